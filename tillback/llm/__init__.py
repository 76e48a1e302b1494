"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing."""
