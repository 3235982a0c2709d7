"""Stored result tables and keyed serving tables."""

__all__ = []
