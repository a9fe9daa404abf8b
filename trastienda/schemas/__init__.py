"""Declarative table definitions that drive the readers, loads and checks."""
