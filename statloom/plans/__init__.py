"""Jobs that read a directory of input tables, run operators and publish results."""
