"""Batch jobs that publish tables.

Each job is a function of `(spark, data_dir, output)` that writes to the `output` path and returns
its result. Without `output` it does a dry run in a temporary directory. Jobs publish through
`sources.output`, or `sources.store` if incremental, so they can be stopped and rerun at any time.
"""
