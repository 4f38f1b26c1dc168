WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY userid, id ORDER BY requested_at, delete_id) AS turn FROM delete_requests
), documents AS (
    SELECT *, row_number() OVER (PARTITION BY userid, id ORDER BY createdat NULLS LAST, _id) AS turn FROM search_history
)
SELECT delete_id, r.userid, r.id,
       CASE WHEN d._id IS NOT NULL THEN 'removed'
            WHEN EXISTS (FROM search_history h WHERE h.userid = r.userid AND h.id = r.id) THEN 'surplus'
            ELSE 'no_match' END AS outcome,
       d._id AS removed_id
FROM requests r LEFT JOIN documents d USING (userid, id, turn)
