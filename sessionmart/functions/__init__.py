"""Column expressions: text validation and casts, dates, money and weather JSON."""
