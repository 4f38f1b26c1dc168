WITH snapshots AS (
    SELECT snapshot_month, row_number() OVER (ORDER BY snapshot_month) AS number FROM user_map GROUP BY snapshot_month
), states AS (
    SELECT userid, snapshot_month, number, min(subscription_type) AS subscription_type, min(location) AS location
    FROM user_map JOIN snapshots USING (snapshot_month) WHERE userid IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT userid, subscription_type, location, run, min(snapshot_month) AS valid_from, max(number) + 1 AS number
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY userid, subscription_type, location ORDER BY number) AS run
        FROM states
    )
    GROUP BY userid, subscription_type, location, run
)
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY valid_from)::INT AS version, subscription_type,
       location, valid_from, snapshot_month AS valid_to, snapshot_month IS NULL AS is_current
FROM runs LEFT JOIN snapshots USING (number)
