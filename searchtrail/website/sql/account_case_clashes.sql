SELECT field, _id, original, lower(original) AS folded, count(*) OVER alike AS group_size,
       min(_id) OVER alike AS first_id
FROM (SELECT 'email' AS field, _id, email AS original FROM accounts UNION ALL SELECT 'username', _id, username
    FROM accounts)
WHERE original <> ''
WINDOW alike AS (PARTITION BY field, lower(original))
QUALIFY group_size > 1
