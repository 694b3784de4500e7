SELECT lat, lon,
       (row_number() OVER (PARTITION BY lat, lon ORDER BY round(km, 9), neighbour_lat, neighbour_lon))::INT AS rank,
       neighbour_lat, neighbour_lon, km AS distance_km
FROM distances QUALIFY rank <= 5
