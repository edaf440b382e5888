"""Column expressions: time arithmetic, clinical scores and text clean-up."""
