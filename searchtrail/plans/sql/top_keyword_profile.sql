WITH searches AS (${labelled_searches}),
counts AS (SELECT report_month, userid, keyword, category, count(*) AS total FROM searches GROUP BY ALL),
activity AS (SELECT report_month, userid, count(DISTINCT createdat::DATE) AS active_days FROM searches GROUP BY ALL)
SELECT report_month, userid, keyword AS Most_Search, total AS TotalSearch, active_days AS Number_Active_Date,
       printf('%.2f', active_days / 30 * 100) AS Activeness, category
FROM counts JOIN activity USING (report_month, userid)
QUALIFY row_number() OVER (PARTITION BY report_month, userid ORDER BY total DESC, keyword NULLS LAST) = 1
