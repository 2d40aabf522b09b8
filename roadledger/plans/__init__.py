"""Batch jobs, with one package per product layer."""
