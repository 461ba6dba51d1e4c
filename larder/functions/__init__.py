"""Column expressions: envelope decoding and encoding, text and time conversions."""
