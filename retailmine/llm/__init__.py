"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents; `queries` applies
them to the `documents` table. Nothing else in the package imports from here.
"""
