"""Structured Streaming helpers that keep tables correct despite redelivery, late data and restarts."""
