"""Jobs that keep a lake up to date. Rerunning a job never duplicates or loses rows."""
