"""Operators that turn a raw corpus into training data for language models.

Input documents have an integer ``doc_id`` column and a ``text`` column. Other columns are ignored or passed through,
and an output column overwrites an input column of the same name. Nothing else in the library depends on this package.
"""
