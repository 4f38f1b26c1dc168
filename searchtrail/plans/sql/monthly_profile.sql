WITH searches AS (
    SELECT folder_month AS report_month, userid, createdat, keyword FROM (${typed_lake_rows})
)
SELECT * FROM (${report_of_searches})
