"""Spark pipelines that turn captured restaurant listings and menus into clean, deduplicated tables."""

__version__ = "0.1.0"
