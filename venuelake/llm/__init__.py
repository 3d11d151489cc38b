"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and other columns); ``queries`` runs them over whole tables.  Operators read the
columns they name and return a fixed set of columns, so further columns of the
input, whatever their names, change nothing.
"""
