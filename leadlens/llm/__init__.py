"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Both are nullable and duplicate
rows are allowed; each operator documents how it handles these cases. `queries` applies the operators
to a directory of tables. Nothing else in the library depends on this package.
"""
