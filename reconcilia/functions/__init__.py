"""Column expressions that cleanse and normalize raw export cells."""
