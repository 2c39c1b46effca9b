"""Jobs bound to tables: each function takes a SparkSession and the folder that
holds the input tables, plus parameters, and returns the result DataFrame."""
