SELECT searchtype, ${folded:query_text} AS keyword, count(*) AS requests,
       count(*) FILTER (len(results) = 0) AS misses, misses / requests AS miss_rate,
       count(DISTINCT userid) FILTER (len(results) = 0) AS users_missed,
       max(requested_at) FILTER (len(results) = 0) AS last_miss_at
FROM search_responses WHERE results IS NOT NULL GROUP BY searchtype, keyword HAVING misses > 0
