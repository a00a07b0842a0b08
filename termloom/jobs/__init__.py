"""Batch job entry points that validate paths, process the input and write the results."""
