"""Upsert current shift volunteers into each state's base, keyed by email."""
