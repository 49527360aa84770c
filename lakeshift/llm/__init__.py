"""Operators for preparing text corpora: archives, deduplication, classifiers, search, mixing and packing.

Each module holds one operator that takes and returns DataFrames and knows nothing about where
its tables come from; ``jobs`` binds the operators to a folder of corpus tables.
"""
