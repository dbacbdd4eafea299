"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data use a new lake in scratch space. The ``*_sql`` modules contain independent DuckDB SQL
reference implementations used by the tests.
"""
