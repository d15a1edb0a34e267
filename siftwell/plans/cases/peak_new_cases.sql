SELECT * FROM peak_days
