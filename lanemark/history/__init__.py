"""Analyses of order history: carrier assignments, price changes and edit activity."""
