"""Column expressions: text, names, arithmetic, distributions, splines and geometry."""
