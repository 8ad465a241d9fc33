"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns, plus ``source`` and
``lang`` where documented. Other columns are ignored or passed through, regardless
of their names. ``jobs`` applies each operator to the tables in a directory.
"""
