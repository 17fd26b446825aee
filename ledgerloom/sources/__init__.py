"""Readers of indexer tables and landed payloads, and writers of marts."""
