"""Import and export staged documents in the document store's JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cinelake import schemas
from cinelake.schemas import DATE, LONG, TEXT, record
from cinelake.sources import files
from cinelake.sources.inputs import InputFolder, empty_table

# Field names in the document store. `ENTRY_FIELDS` must match the field order of `schemas.REVIEW_ENTRY`.
ID_FIELD = "Movie ID"
LIST_FIELD = "Reviews"
ENTRY_FIELDS = (
    "Review Summary",
    "Review",
    "Rating",
    "Author",
    "Date",
    "Helpful",
    "Not Helpful",
)
RENAMED_FIELDS = {"character_name": "character", "cast_order": "order"}

STAGED_REVIEWS_SCHEMA = schemas.COLLECTIONS["movie_reviews"]
REVIEW_ENTRIES_TYPE = ArrayType(
    record(
        **{
            name: field.dataType
            for name, field in zip(ENTRY_FIELDS, schemas.REVIEW_ENTRY)
        }
    )
)
JSON_LINE_SCHEMA = record(
    ingest_seq=LONG, **{ID_FIELD: TEXT, LIST_FIELD: REVIEW_ENTRIES_TYPE}
)


def _write_json_lines(documents_df: DataFrame, path: str) -> None:
    """Write documents as JSON Lines, partitioned by `run_date`. Null fields are included."""
    if "reviews" in documents_df.columns:
        converted_df = documents_df.withColumn(
            "reviews", F.col("reviews").cast(REVIEW_ENTRIES_TYPE)
        )
        documents_df = converted_df.withColumnsRenamed(
            {"imdb_id": ID_FIELD, "reviews": LIST_FIELD}
        )
    documents_df.withColumnsRenamed(RENAMED_FIELDS).write.partitionBy("run_date").json(
        path, ignoreNullFields=False
    )


def write_review_documents(documents_df: DataFrame, path: str) -> None:
    _write_json_lines(documents_df.select(*STAGED_REVIEWS_SCHEMA.names), path)


def export_collection(folder: InputFolder, name: str, export_dir: str) -> None:
    """Export a staged collection in the `ExportFolder` layout, adding an `_id` to each document."""
    documents_df = folder.read(name)
    document_id = F.concat_ws(
        "-",
        *(
            column
            for column in ("ingest_seq", "list_pos")
            if column in documents_df.columns
        ),
    )
    _write_json_lines(
        documents_df.withColumn("_id", document_id), f"{export_dir}/{name}"
    )


def read_review_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported review documents into the staging schema; a missing folder yields an empty DataFrame.

    The read fails if a line is malformed or lacks the id or list field, because treating it
    as an empty document would silently drop reviews.
    """
    if not files.list_names(spark, path):
        return empty_table(spark, STAGED_REVIEWS_SCHEMA)
    lines_df = spark.read.schema(record(value=TEXT, run_date=DATE)).text(path)
    parsed_df = lines_df.withColumn(
        "line", F.from_json("value", JSON_LINE_SCHEMA, {"mode": "FAILFAST"})
    )
    imdb_id = F.col("line")[ID_FIELD]
    entries = F.col("line")[LIST_FIELD]
    # Listing the keys reparses the JSON, so only do it to distinguish a null field from a missing one.
    missing_fields = F.array_except(
        F.lit([ID_FIELD, LIST_FIELD]), F.json_object_keys("value")
    )
    has_required_fields = (imdb_id.isNotNull() & entries.isNotNull()) | (
        F.size(missing_fields) == 0
    )
    error_expr = F.raise_error(
        F.lit(f"a review document in {path} lacks '{ID_FIELD}' or '{LIST_FIELD}'")
    )
    validated_df = parsed_df.withColumn(
        "line", F.when(has_required_fields, F.col("line")).otherwise(error_expr)
    )
    return validated_df.select(
        "line.ingest_seq",
        "run_date",
        imdb_id.alias("imdb_id"),
        entries.cast(STAGED_REVIEWS_SCHEMA["reviews"].dataType).alias("reviews"),
    )


class ExportFolder(InputFolder):
    """Reader for the seven collections exported as JSON Lines under `<name>/run_date=<day>/`.

    Unknown fields are ignored, missing fields are null and a missing collection is empty. A malformed line
    fails the read.
    """

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        schema = schemas.INPUTS[name]
        path = self.location(name)
        if name == "movie_reviews":
            return read_review_documents(self.spark, path)
        if not files.list_names(self.spark, path):
            return empty_table(self.spark, schema)
        export_schema = record(
            **{
                RENAMED_FIELDS.get(field.name, field.name): field.dataType
                for field in schema
            }
        )
        return (
            self.spark.read.schema(export_schema)
            .json(path, mode="FAILFAST")
            .select(*export_schema.names)
            .toDF(*schema.names)
        )

    def check_review_documents(self) -> None:
        """Skip upfront validation, since each line is validated on read."""
