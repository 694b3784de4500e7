WITH RECURSIVE grid AS (
    SELECT 0 AS step, month, cell_lat, cell_lon, 0 AS round, value FROM month_cells
    UNION ALL
    SELECT step + 1, month, cell_lat + north, (cell_lon + east + 540) % 360 - 180,
           coalesce(max(round) FILTER (north = 0 AND east = 0), step + 1),
           coalesce(max(value) FILTER (north = 0 AND east = 0), avg(value))
    FROM grid, (VALUES (-1), (0), (1)) n(north), (VALUES (-1), (0), (1)) e(east)
    WHERE step < 5 AND cell_lat + north BETWEEN -90 AND 89
    GROUP BY step, 2, 3, 4
)
SELECT * EXCLUDE (step) FROM grid WHERE step = 5
