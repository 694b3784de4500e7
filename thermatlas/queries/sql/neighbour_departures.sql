SELECT own.lat, own.lon, own.month, own.mean, count(other.mean) AS neighbours,
       median(other.mean) AS neighbour_median, own.mean - median(other.mean) AS departure
FROM mapped_months own
LEFT JOIN (SELECT * FROM distances WHERE km <= 100) d ON d.lat = own.lat AND d.lon = own.lon
LEFT JOIN mapped_months other ON other.lat = neighbour_lat AND other.lon = neighbour_lon AND other.month = own.month
GROUP BY 1, 2, 3, 4
