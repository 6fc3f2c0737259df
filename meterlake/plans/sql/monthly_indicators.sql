SELECT * EXCLUDE (stage) FROM indicators WHERE stage = 'stale'
