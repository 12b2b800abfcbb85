"""Parse counts, votes and ratings from page text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vote formats used by the two page layouts.
ABBREVIATED_COUNT = r"\A(\d+(?:\.\d+)?)[KM]\z"
HELPFUL_SENTENCE = r"(?<!\d)(\d+) out of (\d+) found this helpful"


def parse_integer(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"\A\d+\z"), text.try_cast("bigint"))


def _parse_grouped_integer(token: Column) -> Column:
    return parse_integer(F.translate(token, ",", ""))


def leading_count(text: Column) -> Column:
    """The first token as a number: `1,024 reviews` gives 1024 and `1.2K reviews` gives null."""
    return _parse_grouped_integer(F.regexp_extract(text, r"(?U)\S+", 0))


def trailing_count(text: Column) -> Column:
    """Parse the last token as an integer: `1-50 of 1,234` returns 1234 and `1-50 of many` returns null."""
    return _parse_grouped_integer(F.regexp_extract(text, r"(?U)(?<!\S)(\S++)\s*+\z", 1))


def abbreviated_count(text: Column) -> Column:
    """Parse an integer or a decimal with a K or M suffix. Suffixed values are scaled as doubles, then truncated."""
    multiplier = F.when(text.endswith("K"), 1e3).otherwise(1e6)
    scaled = (
        F.regexp_extract(text, ABBREVIATED_COUNT, 1).try_cast("double") * multiplier
    )
    return F.when(text.rlike(ABBREVIATED_COUNT), scaled.try_cast("bigint")).otherwise(
        parse_integer(text)
    )


def parse_helpful_votes(text: Column) -> tuple[Column, Column]:
    """Parse (helpful, unhelpful) votes from text like `12 out of 15 found this helpful`; both are 0 if absent."""

    def extract_count(group: int) -> Column:
        digits = F.regexp_extract(text, HELPFUL_SENTENCE, group)
        return F.concat_ws("", F.lit("0"), digits).try_cast("bigint")

    return extract_count(1), extract_count(2) - extract_count(1)


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double, or return null. A cast alone would also accept `7d` and `NaN`."""
    # Adding zero normalizes -0.0 to 0.0, so equal ratings serialize identically.
    return F.when(text.rlike(r"\A[+-]?\d+(\.\d+)?\z"), text.try_cast("double") + 0.0)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def positive_or_null(value: Column) -> Column:
    """Replace non-positive values with null, since the API reports unknown amounts as 0."""
    return F.when(value > 0, value)


def page_count(item_count: Column, page_size: int) -> Column:
    """Return the number of pages using exact integer ceiling division, or 0 if there are no items."""
    return F.when(
        item_count > 0, F.call_function("div", item_count - 1, F.lit(page_size)) + 1
    ).when(item_count <= 0, 0)
