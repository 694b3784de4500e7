WITH skies AS (
    SELECT station, month,
           [regexp_split_to_array(layer, '[: ]')
            FOR layer IN regexp_extract_all(HourlySkyConditions, '[A-Z]{2,3}:\d\d( \d+)?')] AS layers,
           least(list_max([layer[2]::INT FOR layer IN layers]), 8) AS cover,
           100 * list_min([layer[3]::BIGINT FOR layer IN layers IF layer[1] IN ('BKN', 'OVC', 'VV')]) AS ceiling
    FROM station_reports
)
SELECT station, month, count(*) AS readings, avg(cover) AS mean_cover, count(ceiling) AS ceilings,
       min(ceiling) AS lowest_ceiling, avg(ceiling) AS mean_ceiling
FROM skies WHERE len(layers) > 0 GROUP BY ALL
