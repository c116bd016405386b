"""Predefined queries over a customer dataset (see :class:`cohortwise.sources.book.DataCatalog`).

Each takes a SparkSession and the dataset directory and returns a DataFrame. Any files that a job
writes go to a new folder in the shared scratch space. Each ``<topic>_sql`` module defines the results
of ``<topic>`` in plain DuckDB SQL, as an independent reference implementation for tests.
"""
