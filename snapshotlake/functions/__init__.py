"""Column expressions for strict JSON parsing, dates, storage keys, title text and vectors."""
