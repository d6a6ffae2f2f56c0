"""Column expressions and the small per-value helpers (Borsh decoding, base58) behind the UDFs."""
