"""Readers for the order-line tables and the landed CSV line files."""
