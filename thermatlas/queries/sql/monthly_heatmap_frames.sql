SELECT *, min(value) OVER () AS vmin, max(value) OVER () AS vmax,
       if(vmax = vmin, 0, (value - vmin) / (vmax - vmin)) AS norm
FROM month_cells
