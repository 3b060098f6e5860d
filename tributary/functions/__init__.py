"""Column expressions: tokenizing, list splitting, line parsing and maps."""

from tributary.functions.text import (
    explode_list,
    split_like_java,
    token_array,
    token_count,
    tokenize,
    tokenize_clean,
    trim_control,
)
from tributary.functions.parsing import amount_is_valid, parse_key_value
from tributary.functions.maps import counts_to_map

__all__ = [
    "amount_is_valid",
    "counts_to_map",
    "explode_list",
    "parse_key_value",
    "split_like_java",
    "token_array",
    "token_count",
    "tokenize",
    "tokenize_clean",
    "trim_control",
]
