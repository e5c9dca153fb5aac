"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames; `queries` binds them to a directory of tables. Documents have the
columns `doc_id` and `text`. Nothing else in the library depends on this subpackage.
"""
