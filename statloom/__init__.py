"""Spark jobs for statistical analysis: gene classification, Bayesian networks and spatial point patterns."""

__version__ = "0.2.0"
