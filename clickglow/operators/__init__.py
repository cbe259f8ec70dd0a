"""Batch operators: DataFrame transformations that are independent of paths and sinks."""
