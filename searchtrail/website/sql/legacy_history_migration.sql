SELECT _id AS userid, position::INT AS position, entry.id, entry.image, entry.title, entry.searchtype, entry.keyword,
       coalesce(entry.createdat, TIMESTAMP '2025-01-03 03:00:00') AS createdat,
       coalesce(entry.id IS NOT NULL AND entry.title <> '' AND entry.keyword <> ''
                AND entry.searchtype IN ('person', 'movie', 'tv'), false) AS valid
FROM (SELECT _id, unnest(searchhistory) AS entry, generate_subscripts(searchhistory, 1) AS position FROM accounts)
