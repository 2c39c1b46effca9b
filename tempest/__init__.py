"""tempest: keyed, timestamped measurement analytics on Spark.

Operators take and return DataFrames. Batch forms run as ordinary Spark SQL
plans; streaming forms run on Structured Streaming with keyed state. The
``plans`` package binds operators to concrete tables: each plan function takes
a SparkSession and a folder holding the input tables and returns a DataFrame.
"""

__all__ = ["session", "sources", "operators", "functions", "sinks", "streaming", "plans"]
