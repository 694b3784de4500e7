SELECT station, ts, year, month FROM reports
