"""Employee hierarchy reports."""
