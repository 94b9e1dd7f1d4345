"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents; ``queries.py``
applies them to a folder's ``documents`` table.  Documents are rows with an
id and a text; every other column passes through untouched.
"""
