SELECT station, lat, lon, ts, field, cell, value FROM field_cells WHERE field ILIKE '%temperature%'
