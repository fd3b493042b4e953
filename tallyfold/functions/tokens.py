"""Tokenizing and normalising expressions, all evaluated inside the JVM.

The word rule is that of splitting a line on the single character U+0020
while dropping trailing empty pieces:

* only U+0020 separates; tabs, no-break spaces, case and punctuation stay
  inside a token;
* leading and interior empty tokens are kept, so ``"a  b"`` gives
  ``["a", "", "b"]`` and ``" a"`` gives ``["", "a"]``;
* trailing empty tokens are dropped, so a line of spaces gives no token,
  while the empty line gives the single empty token.

Spark's ``split`` keeps trailing empty pieces, so the line is right-trimmed
of U+0020 first; ``rtrim`` removes exactly that character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column) -> Column:
    """Array of the line's tokens under the single-space rule (NULL for a NULL line)."""
    line = _col(line)
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(trimmed == "", F.when(line == "", F.array(F.lit(""))).otherwise(F.array().cast("array<string>")))
        .otherwise(F.split(trimmed, " ", -1))
    )


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other spaces stay)."""
    return F.trim(_col(c))


def ascii_upper(c: str | Column) -> Column:
    """Upper-case the ASCII letters a-z and nothing else."""
    return F.translate(_col(c), _LOWER_ASCII, _UPPER_ASCII)


# Leading or trailing characters of Unicode general category P (punctuation).
_EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+\z"


def fold_word(word: str | Column) -> Column:
    """Full Unicode lower case, then strip punctuation at both ends.

    No other normalisation: precomposed and decomposed accents stay
    different.  The result may be the empty string, which callers drop.
    """
    return F.regexp_replace(F.lower(_col(word)), _EDGE_PUNCTUATION, "")
