SELECT * FROM month_pairs
