"""Batch jobs, implemented as functions that transform DataFrames into DataFrames or persisted tables."""
