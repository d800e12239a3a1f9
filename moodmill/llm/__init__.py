"""Web text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Document operators read only `doc_id` (long) and `text` (string), so extra input columns cannot
cause name collisions. Null text is treated as empty unless documented otherwise, and empty input
produces an empty result.
"""
