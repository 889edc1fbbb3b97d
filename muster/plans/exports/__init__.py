"""Roster exports for states and partner organizations."""
