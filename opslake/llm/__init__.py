"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns are never read.
An operator that adds a column replaces any existing one of the same name, like ``withColumn``.
Nothing else in the library depends on this package.
"""
