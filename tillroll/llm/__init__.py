"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator over DataFrames; ``queries`` applies them to a
folder of input tables.  Nothing else in the library imports this package.
"""
