"""Column expressions for cleaning and casting values, and a per-page HTML helper."""
