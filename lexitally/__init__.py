"""Batch and streaming word-frequency analytics for large text collections, built on PySpark."""

from lexitally.functions.text import Tokenizer
from lexitally.settings import ReportSettings
from lexitally.sources.keys import ReportKey

__all__ = ["ReportKey", "ReportSettings", "Tokenizer"]
