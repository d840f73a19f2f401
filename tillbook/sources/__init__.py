"""Readers for the invoice feeds, with declared schemas."""
from tillbook.sources.exclusion import (
    DEFAULT_DESCRIPTION_TERMS,
    DEFAULT_STOCKCODE_TERMS,
    exclusion_terms,
)
from tillbook.sources.invoice_lines import invoice_line_feed, load_invoice_lines

__all__ = [
    "DEFAULT_DESCRIPTION_TERMS",
    "DEFAULT_STOCKCODE_TERMS",
    "exclusion_terms",
    "invoice_line_feed",
    "load_invoice_lines",
]
