"""Skew-resistant joins, windows, medians and graph algorithms that stay distributed when one key dominates."""
