"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the query that
applies it to the stored tables. Nothing outside this subpackage imports it.
"""
