"""Numerical routines with no Spark built-in, run on NumPy arrays within a single task."""
