"""Predefined queries, each a function of a SparkSession and an archive directory of raw feeds.

A plan only connects feeds to the library's analyses and jobs. Jobs that publish tables run against
a scratch database and return the data they wrote. Where a plan can be expressed in SQL, an adjacent
file holds a DuckDB reference query that the tests compare it against.
"""
