WITH zoned AS (
    SELECT *, regexp_extract(time_zone, '\(UTC([+-])(\d\d?)(?::(\d\d))?\)$', ['sign', 'hh', 'mm']) AS shift
    FROM (${labelled_searches}) WHERE region IS NOT NULL
), shifted AS (
    SELECT *, createdat + to_minutes(if(shift.sign = '-', -1, 1)
        * (try_cast(shift.hh AS INT) * 60 + coalesce(try_cast(shift.mm AS INT), 0))) AS local_time
    FROM zoned
)
SELECT region, (dayofweek(local_time) + 1)::INT AS day_of_week, hour(local_time)::INT AS hour_of_day,
       count(*) AS searches, count(DISTINCT userid) AS users
FROM shifted WHERE local_time IS NOT NULL GROUP BY ALL
