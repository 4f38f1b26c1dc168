WITH winners AS (
    SELECT * FROM search_changes
    WHERE documentkey IS NOT NULL AND (
        operationtype = 'delete' OR operationtype IN ('insert', 'update', 'replace') AND fulldocument IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY documentkey ORDER BY change_id DESC) = 1
)
SELECT _id, userid, id, image, title, searchtype, keyword, createdat, NULL::BIGINT AS last_change_id
FROM search_history ANTI JOIN winners ON _id = documentkey
UNION ALL
SELECT documentkey, fulldocument.userid, fulldocument.id, fulldocument.image, fulldocument.title,
       fulldocument.searchtype, fulldocument.keyword, fulldocument.createdat, change_id
FROM winners WHERE operationtype <> 'delete'
