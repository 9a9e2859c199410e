"""Batch jobs, with one package per warehouse stage.

In each package, ``queries`` exposes the jobs as ``(spark, data_dir)`` functions that read from a
directory of input tables. The other modules take DataFrames and a warehouse.
"""
