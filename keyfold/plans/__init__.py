"""Complete jobs composed from sources, functions, operators and sinks.

Each job function takes ``(spark, tables)`` where ``tables`` is the folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame.
"""
