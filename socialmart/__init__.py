"""Competitor analytics on brands' social-media posts and comments, built on PySpark."""

__version__ = "0.1.0"
