"""Reports built directly from the franchise restaurants' CSV exports."""
