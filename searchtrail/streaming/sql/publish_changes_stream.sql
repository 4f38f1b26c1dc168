SELECT json_object('userId', userid, 'searchType', searchtype, 'keyword', keyword,
                   'createdAt', strftime(createdat, '%Y-%m-%dT%H:%M:%S.%f'))::VARCHAR AS message,
       userid, searchtype, keyword, createdat
FROM (
    SELECT fulldocument.* FROM search_changes
    WHERE operationtype IN ('insert', 'update', 'delete') AND fulldocument IS NOT NULL
)
