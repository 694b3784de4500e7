SELECT STATION, DATE, LATITUDE, LONGITUDE, ELEVATION, NAME, REPORT_TYPE, SOURCE
FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'
