"""Approximate metrics from fixed-size sketches, for queries too expensive to compute exactly."""
