"""Column functions: text folding, search words, ages and row checks."""

from marquee.functions.text import (
    fold,
    is_single_keyword,
    normalize_name,
    words,
)
from marquee.functions.values import (
    age_from_birth_date,
    first_field,
    rounded_mean,
    too_long,
    too_many_bytes,
)

__all__ = [
    "age_from_birth_date",
    "first_field",
    "fold",
    "is_single_keyword",
    "normalize_name",
    "rounded_mean",
    "too_long",
    "too_many_bytes",
    "words",
]
