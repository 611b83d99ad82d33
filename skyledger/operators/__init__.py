"""Reusable relational pieces: dimension joins, per-group picks, percentiles, graphs."""
