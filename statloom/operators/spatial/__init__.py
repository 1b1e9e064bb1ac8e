"""Statistics of point patterns in rectangular windows, for any number of patterns in one job."""
