"""Structured Streaming jobs over the invoice and price exports."""
