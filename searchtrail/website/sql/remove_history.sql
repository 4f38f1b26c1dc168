SELECT _id, userid, id, image, title, searchtype, keyword, createdat
FROM search_history
LEFT JOIN (SELECT userid, id, count(*) AS requests FROM delete_requests GROUP BY ALL) USING (userid, id)
QUALIFY row_number() OVER (PARTITION BY userid, id ORDER BY createdat NULLS LAST, _id) > coalesce(requests, 0)
