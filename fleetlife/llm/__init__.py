"""Operators for preparing language-model training text: scoring, filtering,
de-duplication, mixing, tokenising and packing, each over whole tables."""
