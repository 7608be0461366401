"""Operators that prepare a text corpus for training language models.

``sharding``, ``quality`` and ``licenses`` run on built-in Spark functions
alone; the others use Arrow batches inside tasks. ``queries`` applies each
operator to a folder of Parquet tables. No other part of the library needs
this sub-package.
"""
