SELECT * EXCLUDE (months) REPLACE (if(vmax - vmin < 1e-9, 0, norm) AS norm,
                                   if(vmax - vmin < 1e-9, 0, color_index) AS color_index)
FROM heatmaps
