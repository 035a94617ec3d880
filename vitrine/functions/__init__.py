"""Column expressions and scale-safe helpers shared by the operators."""
