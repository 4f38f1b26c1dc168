-- The report over a relation `searches` of report_month, userid, createdat and keyword.
WITH cells AS (
    SELECT report_month, userid, nullif(keyword, '') AS keyword, month(createdat)::INT AS month,
           coalesce(dayofweek(createdat) IN (0, 6), false) AS is_weekend,
           ${time_period:createdat} AS time_period, count(*) AS total
    FROM searches WHERE userid <> '' GROUP BY ALL
), busiest AS (
    SELECT * FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY report_month, userid
        ORDER BY total DESC, keyword NULLS LAST, month NULLS LAST, is_weekend, time_period) = 1
), activity AS (
    SELECT report_month, userid, count(DISTINCT createdat::DATE) AS active_days FROM searches GROUP BY ALL
)
SELECT b.report_month, u.location, b.userid, b.keyword AS Most_Search, active_days AS Number_Active_Date,
       format('{:,.2f}', active_days / 30 * 100) AS Activeness, b.month, is_weekend, time_period,
       total AS TotalSearch, 1 AS "Rank", k.category, nullif(user_name, '') AS user_name, age,
       nullif(gender, '') AS gender, nullif(subscription_type, '') AS subscription_type, registration_date,
       nullif(r.region, '') AS Region, nullif(r.time_zone, '') AS Time_Zone
FROM busiest b
JOIN activity a ON a.report_month = b.report_month AND a.userid = b.userid
LEFT JOIN (SELECT DISTINCT snapshot_month, most_search, nullif(category, '') AS category FROM keyword_map) k
    ON k.snapshot_month = b.report_month AND k.most_search = b.keyword
JOIN user_map u ON u.snapshot_month = b.report_month AND u.userid = b.userid
JOIN region_map r ON r.snapshot_month = b.report_month AND r.location = u.location AND r.location <> ''
