"""Continuous versions of the school totals and series ingestion."""

__all__ = []
