"""Column expressions that use only built-in Spark SQL and are independent of the session time zone and locale."""
