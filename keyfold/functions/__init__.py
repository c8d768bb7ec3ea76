"""Column expressions: key decoders, record schemas and envelope parsing."""
