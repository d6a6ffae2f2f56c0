"""Structured Streaming form of the indexer over live log notifications."""
