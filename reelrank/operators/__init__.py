"""Relational building blocks of the analysis: splits, models, tuning, rankings."""
