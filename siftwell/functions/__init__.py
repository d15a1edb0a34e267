"""Column functions for cleaning and parsing.

All use built-in Spark expressions and work in both batch and streaming queries. Nulls propagate,
invalid input returns null instead of raising, and results do not depend on ANSI mode or the
session time zone.
"""
