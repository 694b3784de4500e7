"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
To set the output folder or other parameters, call the operators, plans and streaming jobs directly.
"""
