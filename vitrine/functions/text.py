"""Text expressions: search tokens and currency codes."""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_PY_TOKEN = regex.compile(TOKEN_PATTERN)

# A well-formed currency code: exactly three ASCII capitals, nothing else
# (``\A`` and ``\z`` so that a trailing newline fails).
CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"

# Plural folding: a token longer than this many characters that ends in
# ``s`` also counts without the ``s``.
_FOLD_MIN_LENGTH = 3
# The folded form of such a token: a whole token of at least four letters or
# digits ending in ``s``, captured without its final ``s``.
PLURAL_PATTERN = r"(?<![\p{L}\p{Nd}])([\p{L}\p{Nd}]{3,})s(?![\p{L}\p{Nd}])"


def search_text(*texts: Column) -> Column:
    """The texts joined with a blank (nulls contribute nothing), lower-cased."""
    return F.lower(F.concat_ws(" ", *texts))


def folded_tokens(text: Column) -> Column:
    """Tokens of an already lower-cased text plus the folded forms of plurals."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    singulars = F.regexp_extract_all(text, F.lit(PLURAL_PATTERN), 1)
    return F.array_union(tokens, singulars)


def fold_query(query: str) -> list[list[str]]:
    """The words of a search phrase, each with its forms: as typed and, for a plural, without its ``s``.

    The phrase is a parameter, not data, so it is tokenised on the driver.
    """
    words = sorted({t.lower() for t in _PY_TOKEN.findall(query or "")})
    return [[w, w[:-1]] if len(w) > _FOLD_MIN_LENGTH and w.endswith("s") else [w] for w in words]


def is_currency_code(c: Column) -> Column:
    """True when ``c`` is exactly three ASCII capitals; null for null."""
    return c.rlike(CURRENCY_CODE_PATTERN)
