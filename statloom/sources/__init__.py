"""Readers and writers: input tables, CSV text, images and job outputs."""
