"""Batch jobs that process their inputs and write the results to an output folder."""
