"""Entry points for all jobs. Each runs on a folder of exports as ``query(spark, folder)``.

Jobs that write output take an optional ``location``, which defaults to a new path in the shared scratch directory.
Most queries have a matching ``..._SQL`` constant: an unoptimized reference implementation in DuckDB SQL.
The tests compare the two results.
"""
