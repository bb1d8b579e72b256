"""Batch and streaming road-traffic analytics on vehicle position reports, built on PySpark."""

from milepost.road import Section

__all__ = ["Section"]
__version__ = "0.1.0"
