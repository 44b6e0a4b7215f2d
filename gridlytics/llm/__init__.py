"""Corpus operators: preparing large text collections as training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of a folder. Working tables go under ``spark.checkpoint.dir``.
"""
