"""Batch jobs and queries, grouped by subject.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write tables also
take ``output_dir``, which defaults to a new directory under the shared checkpoint directory.
"""
