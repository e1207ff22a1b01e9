"""Operators for preparing training text: sharding, de-duplication, packing, token counts, quality and extraction."""
