"""Reusable DataFrame operators, independent of any particular study's tables."""
