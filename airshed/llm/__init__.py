"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Documents are DataFrames with ``doc_id`` and
``text`` columns; :mod:`airshed.llm.queries` applies each operator to the tables in a data folder.
"""
