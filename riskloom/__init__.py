"""Batch and streaming fraud scoring for card payments on Apache Spark."""

__version__ = "0.1.0"
