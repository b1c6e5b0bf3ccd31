"""Preparing text corpora for language-model training.

Each module holds one operator from DataFrames to DataFrames; ``jobs`` applies
the operators to the tables of a folder.  Nothing outside this package
imports it.
"""
