"""End-to-end jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet
tables (``flights.parquet``, ``flight_lines.parquet``, ``archives.parquet``
and the request tables) and returns the job's result as a DataFrame. Jobs
that publish or store a table write it under the shared folder of
``spark.checkpoint.dir`` and return the stored rows.
"""
