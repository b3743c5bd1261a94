"""Preparing language-model training data: scoring, deduplication, extraction, packing.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the stored tables.  Python workers import these
modules, so the package must be installed on (or shipped to) the executors.
"""
