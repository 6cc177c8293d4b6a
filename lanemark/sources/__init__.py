"""Readers for raw extracts and writers for published tables."""
