"""Column expressions shared by the operators: time parsing, rounding, masking, age bands."""
