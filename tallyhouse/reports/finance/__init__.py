"""Profit and loss, budget variance, ledger checks and the denormalized fact table for BI tools."""
