-- DuckDB measures edit distance in bytes. This maps the characters in use, up to 127, to one byte each.
SELECT string_agg(symbol, '' ORDER BY code) AS symbols, string_agg(chr(code), '' ORDER BY code) AS codes
FROM (
    SELECT symbol, row_number() OVER (ORDER BY symbol)::INT AS code
    FROM (
        SELECT DISTINCT unnest(string_split(${folded:keyword}, '')) AS symbol
        FROM (SELECT keyword FROM search_log UNION SELECT most_search FROM keyword_map)
    )
    WHERE symbol <> ''
)
