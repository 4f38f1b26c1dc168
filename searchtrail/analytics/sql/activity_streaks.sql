WITH days AS (
    SELECT *, active_on - row_number() OVER in_order::INT AS streak, active_on - lag(active_on) OVER in_order - 1 AS gap
    FROM (SELECT DISTINCT userid, createdat::DATE AS active_on FROM search_log)
    WINDOW in_order AS (PARTITION BY userid ORDER BY active_on)
), runs AS (
    SELECT userid, count(*)::INT AS length, min(active_on) AS first_day, max(active_on) AS last_day, max(gap) AS gap
    FROM days GROUP BY userid, streak
)
SELECT userid, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start, coalesce(max(gap), 0)::INT AS longest_gap,
       coalesce(max(length) FILTER (last_day = (SELECT max(createdat)::DATE FROM search_log)), 0) AS current_streak
FROM runs GROUP BY userid
