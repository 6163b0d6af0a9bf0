"""Reusable DataFrame operators: ordinals, similarity search, components, tree reduce, upsert, model calls."""
