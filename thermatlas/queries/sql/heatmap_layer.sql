SELECT * EXCLUDE (months) FROM heatmaps WHERE field = 'DryBulbTemperature'
