"""Customer and product sales reports, and consistency checks on the order tables."""
