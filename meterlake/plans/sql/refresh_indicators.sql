SELECT * FROM indicators
