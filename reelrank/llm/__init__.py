"""Preparation of training text: cleaning, deduplication, mixing, packing and sharding.

Each module is one operator on a table of documents (or pages) and can be used
on its own; ``jobs`` applies them to the tables in a source folder.
"""
