"""Bayesian networks over categorical tables: scores, structure search, fitting and exact inference."""
