"""Named queries: predefined plans over a directory of datasets.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
workspace, never the input directory. Where the result can be expressed in SQL, a `.sql` file of
the same name next to the query provides a DuckDB reference, and tests check that the two match.
"""
