"""Reusable table operators: first-per-key, ranks, shares, percentiles and sketches."""
