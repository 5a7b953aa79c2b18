"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables.

Queries that write output also accept a ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module provides plain DuckDB SQL equivalents of its sibling module's queries as a reference for tests.
"""
