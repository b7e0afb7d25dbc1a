"""Column expressions shared by the operators: URLs, product records, amounts and time."""
