"""Operators that prepare text corpora for language-model training, and the queries that apply them.

Each module holds one operator over a DataFrame of documents or vectors. ``queries`` applies each to
whole tables. Nothing else in the library depends on this subpackage.
"""
