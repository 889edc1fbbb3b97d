"""Task boards that some states use to track volunteers, with one task per person."""
