"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search."""
