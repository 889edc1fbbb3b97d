"""Cross-system volunteer data: the all-time roster, activity events and consumer-facing views."""
