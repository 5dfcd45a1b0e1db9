"""Batch jobs, grouped by domain.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also
take `output_dir`, which defaults to a new directory under the cluster's shared directory. Each job is
defined alongside its DataFrame transformations and, where the result can be expressed in SQL, a `.sql`
file of the same name that the tests use as a reference.
"""
