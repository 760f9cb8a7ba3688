"""Relational building blocks: conforming, per-style activity, ranking, sketches."""
