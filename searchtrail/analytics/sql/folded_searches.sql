SELECT * FROM (SELECT userid, createdat, ${folded:keyword} AS keyword FROM search_log) WHERE keyword <> ''
