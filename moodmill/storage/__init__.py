"""Durable storage. Output is published atomically, exactly once, and is immutable."""
