-- Every run's edition of a month is computed as a month of its own, named like '2024-09/2'.
WITH exported AS (
    SELECT *, strftime(createdat, '%Y-%m') AS event_month FROM (${export_by_ingest_time})
), editions AS (
    SELECT *, event_month || '/' || run_no AS edition,
           event_month || '/' || lag(run_no) OVER (PARTITION BY event_month ORDER BY run_no) AS previous
    FROM (SELECT DISTINCT run_no, event_month FROM exported)
), searches AS (
    SELECT edition AS report_month, userid, createdat, keyword
    FROM editions e JOIN exported x ON x.event_month = e.event_month AND x.run_no <= e.run_no
), keyword_map AS (
    SELECT m.* REPLACE (edition AS snapshot_month) FROM main.keyword_map m JOIN editions ON snapshot_month = event_month
), user_map AS (
    SELECT m.* REPLACE (edition AS snapshot_month) FROM main.user_map m JOIN editions ON snapshot_month = event_month
), region_map AS (
    SELECT m.* REPLACE (edition AS snapshot_month) FROM main.region_map m JOIN editions ON snapshot_month = event_month
), users AS (
    SELECT report_month AS edition, userid, Most_Search, TotalSearch, Number_Active_Date,
           list_sort(list(row(
               location, month, is_weekend, time_period, category, user_name, age, gender, subscription_type,
               registration_date, Region, Time_Zone, Most_Search, TotalSearch, Number_Active_Date))) AS all_rows
    FROM (${report_of_searches}) GROUP BY ALL
)
SELECT e.run_no, event_month AS report_month, n.userid, if(o.userid IS NULL, 'added', 'changed') AS correction,
       o.Most_Search AS old_Most_Search, n.Most_Search, o.TotalSearch AS old_TotalSearch, n.TotalSearch,
       o.Number_Active_Date AS old_Number_Active_Date, n.Number_Active_Date,
       (SELECT max(cassandra_timestamp) FROM exported x WHERE x.run_no = e.run_no) AS last_etl_time
FROM editions e
JOIN users n ON n.edition = e.edition
LEFT JOIN users o ON o.edition = e.previous AND o.userid = n.userid
WHERE e.previous IS NOT NULL AND n.all_rows IS DISTINCT FROM o.all_rows
