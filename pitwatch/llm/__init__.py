"""Operators for preparing language-model training text: filtering, de-duplication, tokens, packing."""
