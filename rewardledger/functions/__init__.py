"""Column expressions and vectorised kernels used inside the operators."""
