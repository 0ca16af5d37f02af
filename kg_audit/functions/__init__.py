"""Column expressions: ids, display cells and exact number formatting."""
from kg_audit.functions.numbers import compact_number, group_digits, int_div, percent_text, share

__all__ = [
    "compact_number",
    "group_digits",
    "int_div",
    "percent_text",
    "share",
]
