"""Sources and sinks for trip data: landing zones, extracts, lake tables and databases."""
