"""Batch jobs. Each pairs a DataFrame function with a ``@job`` that runs it on a data directory.

Jobs that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
