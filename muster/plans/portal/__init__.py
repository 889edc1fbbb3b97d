"""Signup portal data: raw CSV pulls and the daily account and shift claim snapshots derived from them."""
