"""Jobs over a table folder: each function takes ``(spark, folder)`` and returns a DataFrame."""
