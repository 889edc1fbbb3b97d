"""Signups from the event tool: host rosters and cancellation risk scoring."""
