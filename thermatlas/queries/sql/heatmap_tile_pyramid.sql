SELECT year, zoom::INT AS zoom, floor((if(x = 180, -180, x) + 180) / (180 / 2 ^ zoom))::INT AS tile_x,
       least(floor((90 - y) / (180 / 2 ^ zoom)), 2 ^ zoom - 1)::INT AS tile_y,
       count(*) AS locations, avg(value) AS mean, min(value) AS lowest, max(value) AS highest
FROM mapped_years, range(9) levels(zoom) GROUP BY ALL
