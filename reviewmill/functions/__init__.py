"""Column expressions for keys, timestamps, raw value parsing, text and vectors."""
