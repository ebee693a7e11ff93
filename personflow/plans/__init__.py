"""Whole transformations built from the operators."""

__all__ = []
