"""Holdfast: subscriber-churn analytics on Spark, from raw exports to scored subscribers."""

__version__ = "0.1.0"
