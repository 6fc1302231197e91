"""Structured Streaming jobs over folders of price-bar CSV files."""
