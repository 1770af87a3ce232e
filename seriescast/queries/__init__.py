"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables described by :class:`seriescast.sources.inputs.Inputs` and is never modified. A
query that writes tables does so in a new temporary store and reads its result back from there.

The ``*_SQL`` constants are independent reference implementations in DuckDB SQL; the tests compare the two results.
"""
