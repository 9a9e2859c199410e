"""A sales-order warehouse on Spark: load, clean, model, validate and report."""

__version__ = "0.1.0"
