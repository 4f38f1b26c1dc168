WITH quarantined AS (
    SELECT msg_offset, reason, CASE WHEN reason IN ('missing_field', 'bad_time') THEN try(decode(payload)) END AS object
    FROM (${message_quarantine}) JOIN main.topic_messages USING (msg_offset)
), members AS (
    SELECT msg_offset, wanted, name, object -> ('$."' || name || '"') AS value
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS name FROM quarantined)
    JOIN (SELECT unnest(['userId', 'searchType', 'keyword', 'createdAt']) AS wanted)
        ON regexp_full_match(name, '[A-Za-z_]+') AND lower(replace(name, '_', '')) = lower(wanted)
    QUALIFY name = wanted OR count(*) OVER (PARTITION BY msg_offset, wanted) = 1
), topic_messages AS (
    SELECT msg_offset, NULL AS sent_at, encode(json_group_object(wanted, CASE
        WHEN wanted = 'createdAt' AND regexp_full_match(value, '[0-9]+')
            AND try_cast(value AS BIGINT) <= 253402300799999
        THEN to_json(epoch_ms(value::BIGINT)::VARCHAR) ELSE value END)) AS payload
    FROM members GROUP BY msg_offset
)
SELECT q.msg_offset, q.reason, r.msg_offset IS NOT NULL AS replayed, userid, searchtype, keyword, createdat
FROM quarantined q LEFT JOIN (${decoded_messages}) r ON r.msg_offset = q.msg_offset AND r.reason IS NULL
