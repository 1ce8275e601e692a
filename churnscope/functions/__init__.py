"""Column expressions: rounding and display text, lifecycle stages, question routing."""
