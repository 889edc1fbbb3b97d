"""Validation of the manually maintained base and board registries against captured data."""
