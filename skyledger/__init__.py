"""Skyledger: an airline booking database implemented as Spark jobs."""

__version__ = "0.1.0"
