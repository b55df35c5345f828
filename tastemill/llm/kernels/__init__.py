"""Compute kernels that the corpus operators run on bounded batches within a single Spark task."""
