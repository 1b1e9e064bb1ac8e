"""Classifiers and their cross-validated evaluation."""
