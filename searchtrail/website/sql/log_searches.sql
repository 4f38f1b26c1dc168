SELECT * FROM (
    SELECT request_id, userid, results[1].id AS id,
           CASE searchtype WHEN 'person' THEN results[1].profile_path ELSE results[1].poster_path END AS image,
           CASE searchtype WHEN 'movie' THEN results[1].title ELSE results[1].name END AS title,
           searchtype, query_text AS keyword, requested_at AS createdat
    FROM search_responses
)
WHERE id IS NOT NULL AND userid <> '' AND title <> '' AND keyword <> '' AND searchtype IN ('person', 'movie', 'tv')
