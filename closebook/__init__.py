"""Profit-and-loss (P&L) reporting for a retail broker, on Apache Spark."""

from closebook.session import get_session
from closebook.sources.book import Book

__all__ = ["Book", "get_session"]
