"""Jobs over a folder of tables. Each takes ``(spark, root)`` and returns a DataFrame."""
