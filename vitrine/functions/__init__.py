"""Column expressions shared by the operators: text normalisation, number
parsing, the two roundings, price bands and distributed ordering helpers."""

from vitrine.functions.text import (MISSING_TOKENS, WHITESPACE, missing_to_null,
                                    strip_ws, to_text)
from vitrine.functions.numbers import (INTEGER_PATTERN, NUMBER_PATTERN,
                                       parse_number, round_away, round_even)
from vitrine.functions.bands import (brand_tier, ingredient_count, premium_flag,
                                     price_segment, skin_type_count, value_profile)

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "missing_to_null", "strip_ws", "to_text",
    "INTEGER_PATTERN", "NUMBER_PATTERN", "parse_number", "round_away", "round_even",
    "brand_tier", "ingredient_count", "premium_flag", "price_segment",
    "skin_type_count", "value_profile",
]
