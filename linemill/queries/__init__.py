"""Predefined queries over a data directory.

Every query takes `(spark, sf_dir)`, where `sf_dir` is a directory with the tables listed in
`sources.schemas.TABLE_SCHEMAS`, and returns a DataFrame. A query that wraps a job runs it end to
end, writing its outputs to a new scratch path under the shared checkpoint directory.

Where a query can be expressed in plain SQL, a constant next to it holds the DuckDB reference
query. The tests compare the two results.
"""
