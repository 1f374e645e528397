"""Forecasting, scoring and segmentation models.

Every model is fitted on aggregates, such as monthly totals or grouped row counts, so the large
tables are scanned once regardless of the number of training iterations.
"""
