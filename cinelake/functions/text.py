"""Clean titles, links and coded values, and tokenize text into words and sentences."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The metadata API's base URL for posters, and the labels for its gender codes 0 to 3.
POSTER_BASE_URL = "https://image.tmdb.org/t/p/w500"
GENDER_NAMES = ["Not set / not specified", "Female", "Male", "Non-binary"]


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def unranked_title(heading: Column) -> Column:
    """Strip surrounding whitespace and one rank prefix, such as `12. `, from a listing heading."""
    stripped = F.regexp_replace(heading, r"(?U)\A\s+|(?<!\s)\s++\z", "")
    return F.regexp_replace(stripped, r"(?U)\A[0-9]+\.\s*", "")


def linked_title_id(href: Column) -> Column:
    """Return the path segment after the first `/title/`, or null if there is none."""
    return blank_to_null(F.regexp_extract(href, "/title/([^/]*)", 1))


def poster_url(path: Column) -> Column:
    return F.concat(F.lit(POSTER_BASE_URL), blank_to_null(path))


def gender_name(code: Column) -> Column:
    """Map a gender code to its label. Unknown codes are cast to string."""
    return F.coalesce(F.get(F.lit(GENDER_NAMES), code), code.cast("string"))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (maximal runs of Unicode letters), preserving order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), F.lower)


def lower_letters(text: Column) -> Column:
    """Lowercase text, preserving word boundaries. Plain `lower` turns İ into i plus a combining mark."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("ı")))


def find_words(lowercase_text: Column, keywords: Collection[str]) -> Column:
    """Return all whole-word matches of `keywords` in lowercase text, preserving order and duplicates."""
    initials = re.escape("".join(sorted({word[0] for word in keywords})))
    # Consume the preceding character, because a lookbehind sees only half of a surrogate pair.
    # Checking the first letter avoids comparing most words against every keyword.
    pattern = rf"\P{{L}}(?=[{initials}])({'|'.join(map(re.escape, sorted(keywords)))})(?!\p{{L}})"
    return F.regexp_extract_all(
        F.concat_ws("", F.lit(" "), lowercase_text), F.lit(pattern), 1
    )


def sentences(text: Column) -> Column:
    """Split text into sentences on periods, exclamation marks, question marks and newlines."""
    return F.split(text, r"[.!?\n]+")


def digest(df: DataFrame, *columns: str) -> Column:
    """Compute a 32-byte SHA-256 hash of the given string, numeric and date columns for row comparison.

    Strings are length-prefixed, so nulls, empty strings and text shifted between
    adjacent columns all produce different hashes.
    """
    sql_templates = {
        "string": "coalesce(octet_length({0}), -1), {0}",
        "date": "coalesce(string(unix_date({0})), '')",
    }
    dtypes = dict(df.dtypes)
    expressions = [
        sql_templates.get(dtypes[name], "coalesce(string({0}), '')").format(f"`{name}`")
        for name in columns
    ]
    return F.expr(f"unhex(sha2(concat_ws(':', {', '.join(expressions)}), 256))")
