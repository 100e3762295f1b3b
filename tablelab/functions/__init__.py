"""Column-level helpers shared by the operators (missing values, rounding,
p-values, value text)."""
