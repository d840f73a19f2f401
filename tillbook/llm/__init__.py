"""Training-data operators: encoding, filtering, deduplication, mixing and archiving of text.

Nothing outside this package imports it; it builds on the shared helpers for
stored tables and sessions.
"""
