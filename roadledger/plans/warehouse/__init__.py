"""Load the corporate layer and star schema from the source tables."""
