"""Split English text into normalized clauses for pattern-based extraction of opinions and their targets.

A normalized clause is lowercase and single-spaced. Degree adverbs are removed, linking verbs become `=` and
negations become `¬`. For example, "Nolan's plot isn't very thin" becomes "the plot = ¬ thin".
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.grammar import (
    CONNECTIVE,
    DEGREE_ADVERB,
    DETERMINER,
    LINKING_VERB,
    NEGATOR,
    PRONOUN,
    WORD,
)

_START, _END = r"(?<!\S)", r"(?!\S)"
CONTENT_WORD = rf"(?!(?:{DETERMINER}|{CONNECTIVE}|{PRONOUN}){_END}){WORD}{_END}"
NOUN_PHRASE = rf"{CONTENT_WORD}(?: (?:(?:of|between) (?:the )?)?{CONTENT_WORD})*+"
# One or more noun phrases joined by "and".
NOUN_PHRASE_LIST = rf"{_START}{NOUN_PHRASE}(?: and (?:{DETERMINER} )?{NOUN_PHRASE})*+"

_FILLER = rf"(?:not only|{DEGREE_ADVERB}|also|both|such|even|still|at all|did|does|do|genuinely|completely|deeply|painfully)"
_INTENSIFIER = "(?:total|complete|real|utter|absolute)"


def _pad_words(words: str) -> str:
    """Pad each word with its own leading and trailing space so adjacent whole-word matches do not overlap."""
    return f" {words.replace(' ', '  ')} "


_MARK_REWRITES = [
    (r"[^\pL\pM\pN '-]", r" \0 "),
    (r" [\t\p{Zs}\x{180e}]+", " "),
    # Drop questions, which express no opinion, unless they end in "?!".
    (r"\? !", "! !"),
    (r"[^.!?\n]+\?", "."),
    (r"(^|[.!\n]) (?:does|is|are|were) [^.!\n]+", r"\1."),
]
_WORD_REWRITES = [
    # Treat an intensifier after "a" or "an" as a degree adverb.
    (
        r"([^\pL\p{Nd}\p{Mn}]\p{Mn}*an? )" + _pad_words(_INTENSIFIER),
        r"\1" + _pad_words("very"),
    ),
    (_pad_words(_FILLER), ""),
    (_pad_words(f"(?:{NEGATOR}|neither|anything but|far from)"), _pad_words("¬")),
    (_pad_words(f"(?:{LINKING_VERB}|:)"), _pad_words("=")),
    (_pad_words("(it|that|there|he|she)'s"), _pad_words(r"\1 =")),
]
_POSSESSIVE = rf" (?=\p{{L}}++'s{_END})(?<! the | its | a | an )\p{{L}}++'s"
# A conjunction between two statements marks the end of the first.
_FIRST_STATEMENT = (
    rf"(=[^=,;.!?\n]*?) (?:and|but|yet)(?= (?:{DETERMINER} )?{NOUN_PHRASE}(?: ¬)? =)"
)
_CLAUSE_BOUNDARY = rf" (?:[-—–]|though|although|while|whereas|because|but(?= (?:the|its|{PRONOUN}) )){_END}"


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def _replace_if_contains(
    text: Column, substring: str, pattern: str, replacement: str
) -> Column:
    """Apply `regexp_replace` only if the text contains `substring`. Every match of `pattern` must contain it."""
    return _evaluate_once(
        text,
        lambda col: F.when(
            col.contains(substring), F.regexp_replace(col, pattern, replacement)
        ).otherwise(col),
    )


def _normalize_text(text: Column) -> Column:
    """Apply the punctuation and word rewrite rules to the text.

    Spark's regex engine tries each alternative in turn at every space. Arrow's scans each byte once,
    regardless of the number of alternatives, but does not support lookarounds.
    """

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array) -> pa.Array:
        for pattern, replacement in _MARK_REWRITES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        texts = pc.binary_join_element_wise(
            pc.replace_substring(texts, " ", "  ").cast(pa.string()), "", " "
        )
        for pattern, replacement in _WORD_REWRITES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return pc.replace_substring(pc.utf8_slice_codeunits(texts, 0, -1), "  ", " ")

    return rewrite(text)


def extract_clauses(text: Column) -> Column:
    """Return the text's normalized clauses in order, excluding questions. Null text yields an empty array."""
    normalized = F.lower(F.concat_ws("", F.lit(" "), text))
    for char, replacement in (("’", "'"), ("=", " "), ("¬", " ")):
        normalized = F.replace(normalized, F.lit(char), F.lit(replacement))
    normalized = _normalize_text(
        _replace_if_contains(normalized, "n't", r"n't\b", " not")
    )
    normalized = F.regexp_replace(
        _replace_if_contains(normalized, "'s", _POSSESSIVE, " the"),
        _FIRST_STATEMENT,
        "$1 ,",
    )
    clauses = F.split(
        F.regexp_replace(normalized, _CLAUSE_BOUNDARY, ","), r"[,;.!?\n()&]"
    )
    return F.array_remove(F.transform(clauses, lambda clause: F.trim(clause)), "")


def split_noun_phrases(phrase_list: Column) -> Column:
    """Split a `NOUN_PHRASE_LIST` match into individual noun phrases."""

    def split_match(match: Column) -> Column:
        # Spark recompiles the split pattern for each row, so skip the split in the common single-phrase case.
        phrases = F.split(match, rf" and (?:{DETERMINER} )?")
        return F.when(~match.contains(" and "), F.array(match)).otherwise(phrases)

    return _evaluate_once(phrase_list, split_match)


def trailing_noun_phrases(fragment: Column) -> Column:
    """Return the `NOUN_PHRASE_LIST` match ending a normalized clause fragment (ignoring trailing negation), or null."""
    trimmed = F.btrim(fragment, F.lit(" ¬"))
    last_match = F.try_element_at(
        F.regexp_extract_all(trimmed, F.lit(NOUN_PHRASE_LIST), 0), F.lit(-1)
    )
    return _evaluate_once(
        last_match, lambda match: F.when(trimmed.endswith(match), match)
    )
