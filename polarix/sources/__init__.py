"""Readers for the landed line tables and the report sink."""
