"""Input tables and the parsers that turn raw text into typed rows."""

from cinerank.sources import catalogue, rating_lines, tables

__all__ = ["catalogue", "rating_lines", "tables"]
