"""Microscopy study jobs that compute spatial statistics from images and scanned cell positions."""
