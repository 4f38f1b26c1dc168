SELECT *, searches / sum(searches) OVER (PARTITION BY age_band, gender) AS share,
       share / (sum(searches) OVER (PARTITION BY category) / sum(searches) OVER ()) AS lift
FROM (
    SELECT CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 END AS age_band, gender, category, count(*) AS searches
    FROM (${labelled_searches}) WHERE listed AND category IS NOT NULL GROUP BY ALL
)
