"""Column functions: native Spark expressions applied to whole tables."""

from pitchlab.functions.clock import (
    clock_parts,
    format_clock,
    is_valid_clock,
    parse_clock,
    strip_blanks,
    whole_seconds,
)
from pitchlab.functions.geometry import euclidean
from pitchlab.functions.results import half_sides, match_result

__all__ = [
    "clock_parts",
    "euclidean",
    "format_clock",
    "half_sides",
    "is_valid_clock",
    "match_result",
    "parse_clock",
    "strip_blanks",
    "whole_seconds",
]
