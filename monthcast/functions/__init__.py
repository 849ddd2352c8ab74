"""Column expressions for date arithmetic, strict text parsing, safe division and rolling statistics."""
