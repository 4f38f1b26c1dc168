WITH deleted AS (
    SELECT documentkey AS _id FROM search_changes WHERE operationtype IN ('insert', 'update', 'replace', 'delete')
    GROUP BY documentkey HAVING arg_max(operationtype, change_id) = 'delete'
), versions AS (
    SELECT _id, userid, createdat, keyword FROM search_history
    UNION ALL SELECT documentkey, fulldocument.userid, fulldocument.createdat, fulldocument.keyword FROM search_changes
)
SELECT userid, createdat, cassandra_timestamp, keyword, searchtype
FROM search_log ANTI JOIN (FROM versions JOIN deleted USING (_id)) USING (userid, createdat, keyword)
