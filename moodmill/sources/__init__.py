"""Readers and explicit schemas for tables, feeds and CSV logs."""
