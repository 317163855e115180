"""Queries that build the tables for the report pages.

Each report is a function ``(spark, data_dir, view)``. ``data_dir`` is a stored mart or a staging
folder, and ``view`` holds the filters and thresholds. The default view selects the analysis period.
"""
