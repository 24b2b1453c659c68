"""Column expressions: key split, JSON payload typing, time grid, tokenizer, line protocol."""
