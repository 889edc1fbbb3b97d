"""Manually maintained spreadsheet trackers: one row per state, one column per program infrastructure item."""
