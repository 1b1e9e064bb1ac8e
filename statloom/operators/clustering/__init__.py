"""Clustering, projection and cluster profiling."""
