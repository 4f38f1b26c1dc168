-- Every row of every table gets a number and is paired with each of its owners, or with null.
WITH users AS (
    ${erasure_users}
), changes AS MATERIALIZED (
    SELECT row_number() OVER () AS n, documentkey, fulldocument.userid AS userid FROM search_changes
), documents AS (
    SELECT documentkey, userid FROM changes UNION SELECT _id, userid FROM search_history
), owned(table_name, n, userid) AS (
    SELECT 'search_log', row_number() OVER (), userid FROM search_log
    UNION SELECT 'lake_rows', row_number() OVER (), userid FROM lake_rows
    UNION SELECT 'search_history', row_number() OVER (), userid FROM search_history
    UNION SELECT 'search_responses', request_id, userid FROM search_responses
    UNION SELECT 'delete_requests', delete_id, userid FROM delete_requests
    UNION SELECT 'user_map', row_number() OVER (), userid FROM user_map
    UNION SELECT 'report', row_number() OVER (), userid FROM (${monthly_profile})
    UNION SELECT 'accounts', row_number() OVER (), _id FROM accounts
    UNION SELECT 'signups', seq, _id FROM signups s LEFT JOIN accounts a ON a.email = s.email AND a.email <> ''
    UNION SELECT 'search_changes', n, userid FROM changes
    UNION SELECT 'search_changes', n, d.userid FROM changes JOIN documents d USING (documentkey)
    UNION SELECT 'topic_messages', msg_offset, userid
          FROM (SELECT *, regexp_replace(hex(payload), '..', '\0 ', 'g') AS bytes FROM topic_messages)
          LEFT JOIN (SELECT *, regexp_replace(hex(encode('"' || userid || '"')), '..', '\0 ', 'g') AS id FROM users)
              ON contains(bytes, id)
), sizes AS (
    SELECT table_name, count(DISTINCT n) - count(DISTINCT n) FILTER (userid IN (FROM users)) AS rows_left
    FROM (SELECT unnest([
        'search_log', 'lake_rows', 'search_history', 'search_responses', 'delete_requests', 'user_map', 'report',
        'accounts', 'signups', 'search_changes', 'topic_messages']) AS table_name)
    LEFT JOIN owned USING (table_name) GROUP BY ALL
)
SELECT userid, table_name, count(n) AS rows_removed, rows_left
FROM (FROM users, sizes) LEFT JOIN owned USING (userid, table_name) GROUP BY ALL
