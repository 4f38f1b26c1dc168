-- The last run sees every search, so it alone decides what ends up archived.
SELECT createdat::DATE AS event_date, searchtype, keyword,
       count(*) FILTER (createdat < DATE '2025-01-03' - 30) AS archived,
       count(*) FILTER (createdat >= DATE '2025-01-03' - 30) AS live
FROM search_log GROUP BY ALL
