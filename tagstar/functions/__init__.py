"""Column expressions: typing of tag text, hashed keys, formatting and path helpers.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation.
"""

from tagstar.functions.columns import (
    KEY_SEPARATOR,
    all_equal_own_names,
    blank,
    digits_to_number,
    file_extension,
    format_duration,
    has_non_ascii,
    null_safe_differs,
    surrogate_key,
    utc_month,
)

__all__ = [
    "KEY_SEPARATOR",
    "all_equal_own_names",
    "blank",
    "digits_to_number",
    "file_extension",
    "format_duration",
    "has_non_ascii",
    "null_safe_differs",
    "surrogate_key",
    "utc_month",
]
