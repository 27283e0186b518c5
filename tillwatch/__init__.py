"""Batch and streaming fraud detection for mobile-money payments on Apache Spark."""

__version__ = "0.1.0"
