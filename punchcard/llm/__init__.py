"""Preparation of training text for language models: counting, cleaning, de-duplication, mixing, packing."""
