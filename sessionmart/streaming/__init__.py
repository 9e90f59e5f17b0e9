"""Structured Streaming loads of staged extracts and landed weather responses."""
