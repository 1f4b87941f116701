"""Readers and writers for the store's tables, request log and uploads."""
