"""Reusable DataFrame transformations designed to stay parallel under key skew."""
