"""Phone data: profiling, cleaning and merging two files into one analysis table."""
