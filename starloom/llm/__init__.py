"""Operators that prepare training data for language models: one module each, plus the jobs built on them."""
