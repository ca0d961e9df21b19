"""Reports and jobs, exposed as functions of ``(spark, data_dir)`` over the tables in ``sources.tables``.

Input tables are never modified. A job that writes files or tables gets a new workspace in the session's
shared scratch space; to keep its outputs, call the corresponding function in ``plans`` with your own workspace.

Most functions have a matching ``*_SQL`` constant that computes the same result in plain DuckDB SQL and is not
optimized for scale. It serves as the reference implementation that the tests compare the function against.
"""
