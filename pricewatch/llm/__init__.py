"""Operators that prepare text corpora for language-model training.

Each module is one operator over a table of documents (or web pages); the
functions in ``queries`` apply them to the tables of a data folder.
"""
