"""Readers of the raw feeds and the versioned table store jobs publish to."""
