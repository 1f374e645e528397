"""Storage and consistency handling for output and intermediate tables."""
