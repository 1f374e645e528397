"""Retail reports on delivery locations, shipping modes, the catalog, returns, loyalty and forecast rankings."""
