"""Jobs over a data folder: each public function takes ``(spark, data_dir)`` and returns the
job's result as a DataFrame.  Module-level ``*_SQL`` constants state the same result in plain
SQL over the input tables (registered as views under their names); the tests compare both."""
