"""Structured Streaming versions of cleaning, validation and monthly revenue."""
