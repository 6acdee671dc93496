"""Jobs: the operators composed into runnable flows over a folder of input tables.

Every job takes a SparkSession and the folder holding the input tables
(`<folder>/<table>.parquet`) and returns a DataFrame.
"""
