"""Built-in jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only input: a directory of ``NAME.parquet`` tables or a warehouse. Jobs that
write tables also accept ``output_dir``, the target warehouse, where a rerun resumes from the
previous run. If omitted, a new warehouse is created under the session's checkpoint directory.

Results format hashes as lowercase hex, and ``valid_to`` as a UTC string because it can fall in the
year 9999. Each ``*_sql`` module defines the expected results of the corresponding job module in
DuckDB SQL, for use in tests.
"""
