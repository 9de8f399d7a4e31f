"""Typed reads of the source tables, parsing of raw text, and stored tables."""
