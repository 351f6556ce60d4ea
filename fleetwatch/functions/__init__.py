"""Column expressions shared by operators, sources and streams."""
