"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames with a ``doc_id``
and a ``text`` column to a DataFrame.  ``queries`` applies them to a folder
of tables.
"""
