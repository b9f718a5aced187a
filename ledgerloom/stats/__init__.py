"""Hypothesis tests, exact descriptive statistics and sketches, all computed from distributed counts."""
