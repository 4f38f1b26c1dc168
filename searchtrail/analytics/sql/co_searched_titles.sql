WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS users
    FROM (SELECT DISTINCT userid, keyword FROM search_log WHERE keyword IN (SELECT most_search FROM keyword_map))
), pairs AS (
    SELECT a.keyword AS title, b.keyword AS related, count(*) AS shared_users,
           shared_users / (a.users + b.users - shared_users) AS jaccard
    FROM audiences a JOIN audiences b ON a.userid = b.userid AND a.keyword <> b.keyword
    GROUP BY a.keyword, b.keyword, a.users, b.users HAVING shared_users >= 2
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY jaccard DESC, related)::INT AS position,
       related, shared_users, jaccard
FROM pairs QUALIFY position <= 10
