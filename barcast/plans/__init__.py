"""Named queries. Each takes a Spark session and the input data directory, and returns a DataFrame.

Queries that write data accept an optional `output` folder, which defaults to a new one under `spark.checkpoint.dir`.
"""
