"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, at its end, the job that applies it to a folder
of tables. Texts are processed whole. Rows with null texts, empty tables and repeated rows have a defined
result, stated in the docstrings.
"""
