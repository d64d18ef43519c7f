"""Validated, versioned analytics tables for operational incidents, built on Spark."""

__version__ = "0.1.0"
