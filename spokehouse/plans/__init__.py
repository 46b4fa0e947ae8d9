"""Predefined jobs, grouped by subject area.

A job is a function that takes a SparkSession and the feed directory and returns a DataFrame. Jobs
that write output do so under ``output_dir``, which defaults to a new directory in the shared workspace.
Jobs that depend on the reporting date take it as ``as_of``. Given a ``warehouse_dir``, KPI jobs read
the facts and stations stored there instead of the feed. SQL files next to each ``jobs`` module provide
independent reference implementations that the tests compare against.
"""
