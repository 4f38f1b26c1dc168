SELECT report_month, region,
       row_number() OVER (PARTITION BY report_month, region
           ORDER BY users DESC, searches DESC, keyword)::INT AS position,
       keyword, users, searches
FROM (
    SELECT report_month, region, keyword, count(DISTINCT userid) AS users, count(*) AS searches
    FROM (${labelled_searches}) WHERE keyword IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
