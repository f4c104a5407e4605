"""Continuous intake and live boards with Structured Streaming."""
