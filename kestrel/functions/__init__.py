"""Column expressions: tokenizing and strict parsing of raw text."""
