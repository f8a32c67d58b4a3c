"""Spark jobs that turn a store of JSON files and table exports into masked, keyed, queryable tables."""

__version__ = "0.1.0"
