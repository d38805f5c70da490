"""Column helpers shared by every operator."""
from copiste.functions.text import (
    WHITESPACE,
    blank_to_null,
    canonical_number,
    csv_field,
    decimal_text,
    display_name,
    normalize_code,
    numbers_equal,
    parse_comma_decimal,
    parse_plain_decimal,
    strip,
)

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "canonical_number",
    "csv_field",
    "decimal_text",
    "display_name",
    "normalize_code",
    "numbers_equal",
    "parse_comma_decimal",
    "parse_plain_decimal",
    "strip",
]
