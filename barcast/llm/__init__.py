"""Operators that turn a raw text corpus into training data for language models.

Operators read the `doc_id` and `text` columns unless documented otherwise. Reports have a fixed schema regardless of
any other input columns, and functions that filter or edit documents return exactly their input columns.
Nothing else in the library depends on this package.
"""
