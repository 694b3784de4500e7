SELECT station, field, count(*) FILTER (cell IS NULL) AS empty, count(value) AS numbers,
       count(*) FILTER (cell[-1] IN ('s', 'V') AND NUMBER(stem) IS NOT NULL) AS flagged,
       count(*) FILTER (cell = 'T') AS trace, count(*) - empty - numbers - flagged - trace AS other,
       min(value) AS lowest, max(value) AS highest
FROM (SELECT *, cell[:-2] AS stem FROM field_cells) GROUP BY station, field
