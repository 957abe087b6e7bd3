"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: quality rules, line, passage
and near-duplicate removal, fingerprints, language identification, tokenizing,
chat formatting, packing and archives. Nothing else in the library imports
this subpackage.
"""
