"""Operators that prepare text for language model training: extraction, filtering, deduplication, mixing and packing.

Each operator selects only the columns it needs, so extra input columns never cause name collisions.
"""
