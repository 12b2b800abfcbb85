"""Classify API responses by status code and body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status codes for success, missing resources and retryable errors.
STATUS_OK = 200
STATUS_NOT_FOUND = 404
RETRYABLE_STATUSES = (429, 500, 503)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """Check whether `body` is exactly one complete, well-formed JSON object.

    `from_json` stops after the first value and returns partial results for truncated input. The body
    is therefore wrapped in an array with a trailing sentinel, and is valid only if the sentinel is parsed.
    The sentinel contains the body's own hash, so the body cannot spoof it.
    """
    checksum = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"seal":"'), checksum, F.lit('"}]'))
    parsed_checksums = F.from_json(wrapped, "array<struct<seal: string>>", STRICT_JSON)[
        "seal"
    ]
    has_sentinel = F.slice(parsed_checksums, 2, 2).eqNullSafe(F.array(checksum))
    return has_sentinel & body.rlike(r"\A\s*\{")


def failure_kind(status: Column) -> Column:
    """Classify a failed response as `not_found`, `retry` or `error` by its status code."""
    return (
        F.when(status == STATUS_NOT_FOUND, "not_found")
        .when(status.isin(*RETRYABLE_STATUSES), "retry")
        .otherwise("error")
    )
