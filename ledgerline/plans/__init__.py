"""Domain pipelines: pure DataFrame functions plus ``run_*`` jobs over named tables.

Each ``run_*`` function takes a SparkSession and the folder holding the tables,
reads what it needs with declared schemas and returns the result DataFrame.
"""
