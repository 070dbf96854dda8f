"""Predefined queries and jobs over a data directory, as functions of ``(spark, data_dir)``.

Jobs that write output also accept `output_dir`, which defaults to a new directory under
``spark.checkpoint.dir``, and return the data they wrote. The ``sql`` directory contains the
reference SQL queries that the tests compare the results against.
"""
