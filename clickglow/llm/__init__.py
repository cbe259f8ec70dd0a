"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames; ``jobs`` applies each to the corpus tables with production
parameters. Unless documented otherwise, an operator keeps every row, including duplicates, treats
null text as empty, passes other columns through, and overwrites any input column with the same
name as an output column. Nothing else in the library depends on this package.
"""
