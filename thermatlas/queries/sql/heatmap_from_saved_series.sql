SELECT * FROM heatmaps WHERE field = 'DryBulbTemperature'
