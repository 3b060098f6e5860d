"""Operators that prepare training text for language models: scoring, de-duplication, tokens, packing."""
