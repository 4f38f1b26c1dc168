SELECT DISTINCT userid, createdat, keyword, searchtype FROM search_log
