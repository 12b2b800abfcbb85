"""Extract HTML fields from a DataFrame of captured pages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelake.functions import markup
from cinelake.functions.markup import (
    SLICE_BYTES,
    Field,
    Selector,
    page_slices,
    read_fields,
)
from cinelake.schemas import TEXT, record

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle the markup module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def extract_page_fields(
    pages: DataFrame,
    block_selectors: Sequence[Selector],
    block_fields: Mapping[str, Field],
    page_fields: Mapping[str, Field] | None = None,
) -> DataFrame:
    """Replace each page's `html` with its raw `page_fields` and `blocks`, an array of raw `block_fields`.

    Whole pages are parsed in the task that scans them, one batch slice at a time. Null HTML yields no
    fields or blocks. Spark's default Arrow batches are much larger than a slice, so the session's batch
    size limit is lowered to `SLICE_BYTES` unless it is already set.
    """
    conf = pages.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))
    page_fields = page_fields or {}
    block_type = record(**dict.fromkeys(block_fields, TEXT))
    schema = record(
        pages.drop("html").schema,
        **dict.fromkeys(page_fields, TEXT),
        blocks=ArrayType(block_type),
    )
    column_names = schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in page_slices(batches):
            extracted = read_fields(
                batch["html"], block_selectors, block_fields, page_fields
            )
            yield pa.record_batch(
                batch.drop_columns("html").columns + extracted, names=column_names
            )

    # Repair invalid UTF-8 so a page truncated mid-character does not fail its whole batch.
    return pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse_batches, schema
    )
