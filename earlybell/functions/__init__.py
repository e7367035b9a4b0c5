"""Column expressions for parsing raw values, splitting CSV text, and handling numbers and strings."""
