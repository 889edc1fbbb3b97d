"""Training signups, which the portal exposes only through its HTML admin pages."""
