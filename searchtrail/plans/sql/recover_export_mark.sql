WITH files AS (
    SELECT folder_month, file_name, max(createdat) AS mark FROM (${typed_lake_rows}) GROUP BY ALL
)
SELECT strftime(first_day, '%Y-%m') AS run_month, folder_month, file_name, mark
FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) months(first_day)
LEFT JOIN files ON folder_month IN (strftime(first_day, '%Y-%m'), strftime(first_day - INTERVAL 1 MONTH, '%Y-%m'))
QUALIFY row_number() OVER (PARTITION BY first_day ORDER BY folder_month DESC, file_name DESC) = 1
