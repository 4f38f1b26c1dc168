WITH alphabet AS (${one_byte_alphabet}),
titles AS (
    SELECT title, translate(title, symbols, codes) AS coded
    FROM (SELECT DISTINCT ${folded:most_search} AS title FROM keyword_map), alphabet WHERE title <> ''
), unknown AS (
    SELECT keyword, searches, translate(keyword, symbols, codes) AS coded
    FROM (SELECT keyword, count(*) AS searches FROM (${folded_searches}) GROUP BY ALL), alphabet
    WHERE keyword NOT IN (SELECT title FROM titles)
)
SELECT keyword, title, levenshtein(k.coded, t.coded)::INT AS distance, searches
FROM unknown k JOIN titles t ON length(t.coded) BETWEEN length(k.coded) - 2 AND length(k.coded) + 2
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY distance, title) = 1
