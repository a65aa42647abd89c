"""Domain-free DataFrame operators: newest row per key, previous row per series,
top-k per group, data-quality checks."""
