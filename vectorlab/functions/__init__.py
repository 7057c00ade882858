"""Column expressions: parsing text into vectors, vector arithmetic, formatting."""
from vectorlab.functions.parsing import (
    NUMBER_TOKEN,
    STATUS_BLANK,
    STATUS_INVALID,
    STATUS_NULL,
    STATUS_OK,
    all_finite,
    is_blank_line,
    parse_line,
    parse_status,
    strip_ascii_whitespace,
    token_values,
)
from vectorlab.functions.vectors import (
    MAX_CENTER_VALUES,
    centers_literal,
    is_usable_vector,
    nearest_center,
    project,
    squared_distance,
)

__all__ = [
    "MAX_CENTER_VALUES",
    "NUMBER_TOKEN",
    "STATUS_BLANK",
    "STATUS_INVALID",
    "STATUS_NULL",
    "STATUS_OK",
    "all_finite",
    "centers_literal",
    "is_blank_line",
    "is_usable_vector",
    "nearest_center",
    "parse_line",
    "parse_status",
    "project",
    "squared_distance",
    "strip_ascii_whitespace",
    "token_values",
]
