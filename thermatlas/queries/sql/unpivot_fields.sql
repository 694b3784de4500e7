SELECT year, lat, lon, field, value FROM field_years WHERE field IN ('DryBulbTemperature', 'WindSpeed')
