"""Column expressions and vectorized helpers shared by the operators."""
