"""Readers for the broker's tables and storage for results."""
