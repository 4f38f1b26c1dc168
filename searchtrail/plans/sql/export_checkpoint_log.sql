WITH runs AS (
    SELECT run_no, source_max, mark_before FROM (${export_runs})
    UNION ALL SELECT 6, NULL, max(createdat) FROM search_log
), sizes AS (
    SELECT run_no, count(*) AS processed FROM (${incremental_export_parquet}) GROUP BY ALL
)
SELECT run_no,
       CASE WHEN mark_before IS NULL THEN 'first_load' WHEN source_max IS NULL THEN 'missing_timestamp'
            WHEN source_max > mark_before THEN 'new_data' ELSE 'no_new_data' END AS state,
       source_max, mark_before, coalesce(processed, 0) AS num_records_processed,
       CASE WHEN processed > 0 THEN source_max ELSE mark_before END AS last_etl_time
FROM runs LEFT JOIN sizes USING (run_no)
