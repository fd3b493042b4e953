"""Column expressions shared by the operators."""

from tallyfold.functions.tokens import (
    ascii_upper,
    fold_word,
    split_words,
    trim_spaces,
)

__all__ = ["ascii_upper", "fold_word", "split_words", "trim_spaces"]
