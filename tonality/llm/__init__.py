"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages,
vectors or conversations; ``jobs`` applies them to a folder of tables.
Nothing else in the library depends on this subpackage.
"""
