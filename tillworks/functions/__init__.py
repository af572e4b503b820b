"""Column expressions for parsing raw strings without raising on malformed values."""
