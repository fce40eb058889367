"""Jobs and reports. Each takes a SparkSession and an input location, and returns a DataFrame.

Jobs that write results also take an ``output`` directory, which defaults to a new directory in the
shared scratch space. Each ``<name>_sql`` module is a reference implementation of ``<name>`` in plain
DuckDB SQL, and the tests compare their results.
"""
