"""Ingredient usage, cost and stock reports for ordered menu items."""
