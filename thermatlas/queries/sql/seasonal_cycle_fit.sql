WITH terms AS (
    SELECT *, [lat, lon] AS place, month[6:]::INT AS m, cos(pi() * (m - 0.5) / 6) AS c, sin(pi() * (m - 0.5) / 6) AS s
    FROM month_means
), fits AS (
    SELECT place, var_pop(c) * var_pop(s) - covar_pop(c, s) ^ 2 AS determinant,
           (covar_pop(c, mean) * var_pop(s) - covar_pop(s, mean) * covar_pop(c, s)) / determinant AS a,
           (covar_pop(s, mean) * var_pop(c) - covar_pop(c, mean) * covar_pop(c, s)) / determinant AS b,
           avg(mean) - a * avg(c) - b * avg(s) AS level
    FROM terms GROUP BY place HAVING count(DISTINCT m) >= 4
)
SELECT lat, lon, count(*)::INT AS months, level, a, b, sqrt(a * a + b * b) AS amplitude,
       sqrt(avg((mean - level - a * c - b * s) ^ 2)) AS rmse
FROM terms JOIN fits ON terms.place IS NOT DISTINCT FROM fits.place GROUP BY lat, lon, level, a, b
