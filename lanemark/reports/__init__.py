"""Datasets for the report pages, built from ``FreightModel.balances``, either computed or read from storage."""
