"""Slow NumPy reference implementations of the statistics, written from their definitions without reusing job code."""
