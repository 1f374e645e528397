"""Data quality checks for the input table constraints that all reports rely on."""
