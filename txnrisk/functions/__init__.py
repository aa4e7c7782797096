"""Column expressions for UTC date arithmetic, exact means, strict JSON parsing and key generation."""
