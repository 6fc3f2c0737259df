"""Graph and clustering analyses of taxi zones.

Each analysis scans the valid trips once and aggregates them to one row per route or zone. Iterations then run as
Spark jobs on that materialized table, so their cost does not depend on the number of trips.
"""
