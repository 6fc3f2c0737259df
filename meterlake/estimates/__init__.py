"""Sketch- and sample-based estimates with a stated error. Inputs are labelled trips, as stored in silver."""
