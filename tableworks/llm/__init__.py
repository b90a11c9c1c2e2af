"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` binds them to the corpus
tables. Nothing else in the library imports this subpackage.
"""
