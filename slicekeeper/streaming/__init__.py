"""Structured Streaming variants: calendar tagging, per-key throttling, continuous archiving."""
