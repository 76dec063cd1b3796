"""Column expressions: strict JSON, loader-format serialization, window ids and ISO timestamps."""
