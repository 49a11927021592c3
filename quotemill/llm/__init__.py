"""Text corpus preparation for LLM training: filtering, deduplication, mixing and sharding."""
