"""Batch jobs that take their inputs and output directories as arguments."""
