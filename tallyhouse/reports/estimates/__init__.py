"""Approximate metrics based on mergeable sketches, for cases where an exact result would shuffle every row."""
