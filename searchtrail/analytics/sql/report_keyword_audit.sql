WITH totals AS (
    SELECT folder_month AS report_month, userid, nullif(keyword, '') AS keyword, count(*) AS searches
    FROM lake_rows GROUP BY ALL
)
SELECT report_month, userid, Most_Search AS reported_keyword,
       max(searches) FILTER (keyword IS NOT DISTINCT FROM Most_Search) AS reported_searches,
       first(keyword ORDER BY searches DESC, keyword NULLS LAST) AS top_keyword, max(searches) AS top_searches
FROM (${monthly_profile}) JOIN totals USING (report_month, userid)
GROUP BY report_month, userid, Most_Search HAVING reported_searches < top_searches
