"""Column expressions that parse raw fields. Malformed input yields null instead of raising an error."""
