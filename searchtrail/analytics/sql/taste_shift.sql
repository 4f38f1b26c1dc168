WITH favourites AS (
    SELECT report_month, userid, category, count(*) AS searches FROM (${labelled_searches})
    WHERE category IS NOT NULL GROUP BY report_month, userid, category
    QUALIFY row_number() OVER (PARTITION BY report_month, userid ORDER BY searches DESC, category) = 1
)
SELECT b.report_month, b.userid, a.category AS previous_category, a.searches AS previous_searches,
       b.category, b.searches, a.category <> b.category AS changed
FROM favourites a
JOIN favourites b
    ON a.userid = b.userid AND b.report_month = strftime(strptime(a.report_month, '%Y-%m') + INTERVAL 1 MONTH, '%Y-%m')
