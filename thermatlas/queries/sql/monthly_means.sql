SELECT lat, lon, month, field, readings, mean FROM field_months
