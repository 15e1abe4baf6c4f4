"""Column helpers: financial years, text dates, text rules."""
