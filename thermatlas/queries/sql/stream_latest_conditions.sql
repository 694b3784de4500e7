SELECT station, ts, received_at, temperature, lat, lon FROM station_reports WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, received_at DESC, temperature DESC,
                           lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
