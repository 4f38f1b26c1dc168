WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
), members AS (
    SELECT *, object ->> '$.userId' AS userid, object ->> '$.searchType' AS searchtype,
           object ->> '$.keyword' AS keyword, object ->> '$.createdAt' AS written_time,
           json_type(object, '$.userId') AS user_kind, json_type(object, '$.searchType') AS type_kind,
           json_type(object, '$.keyword') AS keyword_kind
    FROM objects
)
SELECT msg_offset, sent_at, coalesce(octet_length(payload), 0)::INT AS payload_bytes, userid, searchtype, keyword,
       ${iso_time:written_time} AS createdat,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN object IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(object), ['userId', 'searchType', 'keyword', 'createdAt'])
                THEN 'missing_field'
            WHEN user_kind <> 'VARCHAR' OR userid = '' OR type_kind NOT IN ('VARCHAR', 'NULL')
                OR keyword_kind NOT IN ('VARCHAR', 'NULL') THEN 'bad_value'
            WHEN createdat IS NULL THEN 'bad_time' END AS reason
FROM members
