SELECT _id,
       CASE WHEN coalesce(userid, '') = '' THEN 'missing_user'
            WHEN id IS NULL THEN 'missing_id'
            WHEN coalesce(title, '') = '' THEN 'missing_title'
            WHEN coalesce(searchtype, '') = '' THEN 'missing_type'
            WHEN searchtype NOT IN ('person', 'movie', 'tv') THEN 'bad_type'
            WHEN coalesce(keyword, '') = '' THEN 'missing_keyword' END AS reject_reason,
       coalesce(h.createdat, TIMESTAMP '2025-01-03 03:00:00') AS createdat, h.createdat IS NULL AS time_defaulted
FROM search_history h
