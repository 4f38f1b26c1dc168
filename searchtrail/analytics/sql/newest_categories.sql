SELECT most_search AS keyword, min(category) AS category FROM keyword_map
WHERE snapshot_month = (SELECT max(snapshot_month) FROM keyword_map) AND category IS NOT NULL
GROUP BY ALL
