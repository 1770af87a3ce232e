"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with the columns ``doc_id``, ``text``, ``lang`` and ``source``, or the subset it needs.
``python -m seriescast.llm`` runs them on Parquet files. Nothing else in the library depends on this package.
"""
