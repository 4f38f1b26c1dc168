-- The five scheduled runs: what each sees, and the event-time mark that it starts from.
SELECT *, lag(source_max) OVER (ORDER BY run_no) AS mark_before
FROM (
    SELECT run_no, run_time, (SELECT max(createdat) FROM search_log WHERE cassandra_timestamp <= run_time) AS source_max
    FROM (VALUES
        (1, TIMESTAMP '2024-10-01 03:00:00'), (2, TIMESTAMP '2024-11-01 03:00:00'),
        (3, TIMESTAMP '2024-12-01 03:00:00'), (4, TIMESTAMP 'infinity'), (5, TIMESTAMP 'infinity')
    ) runs(run_no, run_time)
)
