"""Entry points for all jobs and reports, each called as `query(spark, data_dir, **options)` and returning a DataFrame.

`data_dir` is the read-only directory of input tables. A query that writes tables takes an `output_dir` and returns
the data read back from it; if omitted, a new scratch directory is used. Dates default to the worked example in
`defaults`.
"""
