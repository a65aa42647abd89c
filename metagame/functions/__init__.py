"""Column-level helpers: hash keys, JSON text checks, tier and month parsing."""
