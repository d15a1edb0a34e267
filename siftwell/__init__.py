"""Siftwell turns messy files and message streams into clean tables and ranked reports on Spark."""

__version__ = "0.1.0"
