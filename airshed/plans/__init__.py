"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``), plus optional parameters, and returns
the job's result as a DataFrame. Jobs that publish tables or keep stream state
do so under the application's checkpoint folder (``spark.checkpoint.dir``).
"""
