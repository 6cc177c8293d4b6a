"""Benchmark rate variants and reliability metrics."""
