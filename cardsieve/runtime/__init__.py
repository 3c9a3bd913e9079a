"""Spark runtime utilities: session setup, the shared working directory and skew-resistant joins."""
