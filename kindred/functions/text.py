"""Text cleaning and tokenizing as JVM column expressions.

The chain turns an author description and a post text into lower-case ASCII
word tokens. Every step is a built-in ``regexp_replace``/``split``/``filter``
so it runs inside whole-stage code generation with no Python worker. The
patterns use no lookaround, so the same chain reads identically in other
SQL engines.

Steps:

1. description (empty when null), one space, post text
2. delete every character outside code points 1 to 126 (accents and emoji
   vanish rather than being folded)
3. delete one ``http://``/``https://`` link when it opens the composed text
4. lower-case
5. bracket-like and sentence punctuation, ``...`` and ``--`` become spaces
6. a colon or comma not followed by a digit becomes a space
7. clitics (``n't 'll 're 've 's 'm 'd``) split from their word
8. fused words (``cannot gonna wanna gotta gimme lemme``) split in two
9. all remaining ASCII punctuation is deleted inside tokens
10. split on runs of control characters and spaces
11. drop empty tokens and stop words
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed-specific stop words used when no stop-word table is given.
CUSTOM_STOP_WORDS = ["ll", "let", "followback", "follow", "yay", "http", "retweet", "rt"]

NON_ASCII = r"[^\x01-\x7E]"
LEADING_URL = r"^https?://[^ ]+"
ANY_URL = r"(^| )https?://[^ ]+"
BREAKING_PUNCT = r"""[;@#$%&?!()\[\]{}<>"]|\.\.\.|--"""
COLON_COMMA = r"[:,]([^0-9]|$)"
CLITIC = r"([^' ])(n't|'ll|'re|'ve|'s|'m|'d)\b"
FUSED = r"\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b"
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
WHITESPACE_RUN = r"[\x01-\x20]+"

# Terms are tokens of at least this length that do not start with the
# residue left by stripped short links.
MIN_TERM_LENGTH = 2
LINK_RESIDUE_PREFIX = "tco"


def compose_text(udesc: Column, tweet: Column) -> Column:
    """Description, one space, post text; a null description counts as empty."""
    return F.concat(F.coalesce(udesc, F.lit("")), F.lit(" "), tweet)


def strip_non_ascii(text: Column) -> Column:
    return F.regexp_replace(text, NON_ASCII, "")


def strip_urls(text: Column, mode: str = "leading") -> Column:
    """Delete a link at position 0 (``leading``), every link (``all``) or none (``none``)."""
    if mode == "leading":
        return F.regexp_replace(text, LEADING_URL, "")
    if mode == "all":
        return F.regexp_replace(text, ANY_URL, "$1")
    if mode == "none":
        return text
    raise ValueError(f"unknown url mode {mode!r}")


def clean_text(udesc: Column, tweet: Column, url_mode: str = "leading") -> Column:
    """Steps 1 to 4: composed, ASCII-only, leading link removed, lower case."""
    return F.lower(strip_urls(strip_non_ascii(compose_text(udesc, tweet)), url_mode))


def split_words_text(clean: Column) -> Column:
    """Steps 5 to 9 on cleaned text: a string of space-separated word tokens."""
    s = F.regexp_replace(clean, BREAKING_PUNCT, " ")
    s = F.regexp_replace(s, COLON_COMMA, " $1")
    s = F.regexp_replace(s, CLITIC, "$1 $2")
    s = F.regexp_replace(s, FUSED, "$1$3$5$7 $2$4$6$8")
    return F.regexp_replace(s, ASCII_PUNCT, "")


def raw_tokens(udesc: Column, tweet: Column, url_mode: str = "leading") -> Column:
    """Steps 1 to 10: token array, possibly holding empty strings."""
    return F.split(split_words_text(clean_text(udesc, tweet, url_mode)), WHITESPACE_RUN)


def keep_token(token: Column, stop_words: Iterable[str]) -> Column:
    """Step 11 as a predicate: non-empty and not a stop word (hash-set lookup)."""
    return (token != F.lit("")) & ~token.isin(list(stop_words))


def is_term(token: Column) -> Column:
    """Terms drop link residue and one-letter tokens."""
    return (~token.startswith(LINK_RESIDUE_PREFIX)) & (F.length(token) >= MIN_TERM_LENGTH)


def tokens(udesc: Column, tweet: Column, stop_words: Iterable[str], url_mode: str = "leading") -> Column:
    """Steps 1 to 11: ordered tokens of one post, duplicates kept."""
    words = list(stop_words)
    return F.filter(raw_tokens(udesc, tweet, url_mode), lambda w: keep_token(w, words))


def terms(token_array: Column) -> Column:
    """Keep only the terms of a token array, in order."""
    return F.filter(token_array, is_term)


def bigrams(term_array: Column) -> Column:
    """Consecutive pairs ``'first second'`` of a term array (empty below two terms)."""
    n = F.size(term_array)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(
            F.slice(term_array, 1, n - 1),
            F.slice(term_array, 2, n - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
    )


def remove_stop_words(token_array: Column, stop_words: Iterable[str]) -> Column:
    """Drop empty tokens and stop words from a token array, keeping order and duplicates."""
    words = list(stop_words)
    return F.filter(token_array, lambda w: keep_token(w, words))
