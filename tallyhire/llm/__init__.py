"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the query that applies it to a folder of
tables.  Operators take and return DataFrames; the rest of the library does not
depend on this package.
"""
