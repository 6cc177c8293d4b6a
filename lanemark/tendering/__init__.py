"""Tendering performance: carrier responses, failed rounds and awards above the lowest bid."""
