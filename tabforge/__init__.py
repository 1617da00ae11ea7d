"""Scalable supervised learning on tabular data with Apache Spark."""

__version__ = "0.1.0"
