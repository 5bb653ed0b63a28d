"""Starcast: predict star ratings from large tables of user and movie interactions with Spark."""

__version__ = "0.1.0"
