"""Readers for the raw landing feeds."""
