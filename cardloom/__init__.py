"""Checklists, binder layouts and order lists for trading-card collections, built on Spark."""

__version__ = "0.1.0"
