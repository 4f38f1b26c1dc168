SELECT report_month, s.category AS category_then, n.category AS category_now, count(*) AS searches,
       count(DISTINCT userid) AS users, count(DISTINCT keyword) AS keywords
FROM (${labelled_searches}) s LEFT JOIN (${newest_categories}) n USING (keyword)
GROUP BY ALL
