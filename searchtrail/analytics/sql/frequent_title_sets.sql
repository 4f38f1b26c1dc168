WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY userid, createdat::DATE) AS basket, keyword
    FROM search_log WHERE keyword IN (SELECT most_search FROM keyword_map)
), frequent AS (
    SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY keyword) AS own FROM items
    QUALIFY own >= 3 AND own * 2000 >= total
), pairs AS (
    SELECT a.basket, a.total, a.keyword AS title_1, b.keyword AS title_2, a.own / a.total * b.own / a.total AS chance
    FROM frequent a JOIN frequent b ON a.basket = b.basket AND a.keyword < b.keyword
), sets AS (
    SELECT title_1, title_2, NULL AS title_3, total, chance FROM pairs
    UNION ALL
    SELECT title_1, title_2, keyword, c.total, chance * own / c.total
    FROM pairs p JOIN frequent c ON p.basket = c.basket AND title_2 < keyword
)
SELECT title_1, title_2, title_3, count(*) AS baskets, baskets / total AS support, support / chance AS lift
FROM sets GROUP BY title_1, title_2, title_3, total, chance HAVING baskets >= 3 AND baskets * 2000 >= total
