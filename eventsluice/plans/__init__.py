"""Predefined jobs over a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan connects the folder's tables to the library. Plans that write data use a new scratch lake under
``spark.checkpoint.dir``, run to completion, then read back and return their output.
"""
