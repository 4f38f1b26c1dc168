SELECT _id, userid, createdat, keyword, searchtype
FROM search_history ANTI JOIN search_log USING (userid, createdat, keyword)
WHERE _id IN (SELECT _id FROM (${validate_search_documents}) WHERE reject_reason IS NULL AND NOT time_defaulted)
