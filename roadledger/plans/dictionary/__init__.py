"""The data dictionary and its column lineage."""
