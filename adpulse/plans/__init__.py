"""Staged pipelines and one job per named query."""
