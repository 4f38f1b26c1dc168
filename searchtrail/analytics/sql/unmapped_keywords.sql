WITH unmapped AS (
    SELECT report_month, keyword, count(*) AS searches, count(DISTINCT userid) AS users
    FROM (${labelled_searches}) WHERE keyword IS NOT NULL AND category IS NULL GROUP BY ALL
)
SELECT report_month, keyword, searches, users, min(category) AS suggested_category
FROM unmapped LEFT JOIN keyword_map ON snapshot_month = report_month AND ${folded:most_search} = ${folded:keyword}
GROUP BY ALL
