"""Constraint checks and data profiling for the raw files and source tables."""
