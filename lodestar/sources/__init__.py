"""Readers for the estate's raw feeds and registries, with declared schemas."""
