SELECT _id, userid, id, title, image, strftime(createdat, '%b %-d, %Y') AS date_label,
       upper(left(searchtype, 1)) || substr(searchtype, 2) AS type_label
FROM search_history WHERE userid IN (SELECT a._id FROM accounts a)
