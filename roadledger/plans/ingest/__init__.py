"""Ingestion of yearly files into normalised source tables."""
