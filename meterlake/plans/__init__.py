"""Dry runs that execute the lake's jobs end to end on an extract, using a scratch lake.

Each dry run takes ``(spark, extract_folder)``, executes one operational procedure, such as a forced reload or a
restatement, and returns the resulting state of the lake. Use them to preview the effect of a file delivery or an
edit before applying it to the production lake.
"""
