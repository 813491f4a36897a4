"""Column expressions shared by the operators: exact money arithmetic, parsing, labels."""
