WITH shown AS (
    SELECT request_id, userid, searchtype, hit.id AS id, min(place) AS position
    FROM (SELECT *, unnest(results) AS hit, generate_subscripts(results, 1) AS place FROM search_responses)
    WHERE hit.id IS NOT NULL GROUP BY ALL
)
SELECT searchtype, id, count(*) AS responses, count(*) FILTER (position = 1) AS top_hits,
       count(DISTINCT userid) AS users, avg(position) AS mean_position
FROM shown GROUP BY ALL
