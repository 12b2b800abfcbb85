"""Table-level validation of the warehouse's type, length and key constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions.dates import iso_date
from cinelake.operators.relational import union_all
from cinelake.schemas import Table

# Maps constrained warehouse columns to their staged field names, where the two differ.
STAGED_NAMES = {"character": "character_name"}


def _validated_date_columns(table: Table) -> list[str]:
    """Return the date columns kept as strings until load. Unparseable review dates just become null."""
    return [
        field.name
        for field in table.schema
        if field.dataType == schemas.DATE and table.primary_key
    ]


def _validation_rules(
    date_columns: Iterable[str], max_lengths: Mapping[str, int]
) -> list[tuple[str, str, Column]]:
    """Return a (column name, reason, violation predicate) tuple for each constrained column."""
    date_rules = [
        (name, "bad_date", (F.col(name) != "") & iso_date(F.col(name)).isNull())
        for name in date_columns
    ]
    return date_rules + [
        (name, "too_long", F.length(name) > limit)
        for name, limit in max_lengths.items()
    ]


def typed_columns(table: Table) -> list[Column | str]:
    """Return the select expressions that cast a draft of `table` to its declared types."""
    date_columns = _validated_date_columns(table)
    return [
        iso_date(F.col(name)).alias(name) if name in date_columns else name
        for name in table.columns
    ]


def first_violation(table: Table) -> Column:
    """Return a draft row's first constraint violation, such as `too_long: status`, or null if it is valid."""
    rules = _validation_rules(_validated_date_columns(table), table.max_lengths)
    violations = [
        F.when(is_invalid, f"{reason}: {name}") for name, reason, is_invalid in rules
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def find_invalid_values(read_collection: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per staged value that violates a warehouse column constraint, including duplicates."""

    def check_values(table: Table) -> DataFrame:
        df = read_collection(table.collection).withColumn("pos", F.lit(0))
        if table is schemas.REVIEW:
            df = df.select(
                "ingest_seq", F.posexplode("reviews.author").alias("pos", "author")
            )
        max_lengths = {
            STAGED_NAMES.get(name, name): limit
            for name, limit in table.max_lengths.items()
        }
        checks = [
            F.struct(
                F.lit(name).alias("field"),
                F.when(is_invalid, reason).alias("reason"),
                F.col(name).alias("bad_value"),
            )
            for name, reason, is_invalid in _validation_rules(
                _validated_date_columns(table), max_lengths
            )
        ]
        source = F.lit(table.collection).alias("collection")
        results = df.select(source, "ingest_seq", "pos", F.inline(F.array(*checks)))
        return results.filter(F.col("reason").isNotNull())

    return union_all(
        check_values(table) for table in schemas.TABLES.values() if table.max_lengths
    )


def find_key_violations(read_collection: Callable[[str], DataFrame]) -> DataFrame:
    """Find null and duplicate ids in the keyed tables' source collections. Duplicates that differ are conflicts."""

    def check_primary_key(table: Table) -> DataFrame:
        df = read_collection(table.collection)
        data_columns = [
            name
            for name in df.columns
            if name not in schemas.LIST_INGEST_METADATA.names
        ]
        versions = df.groupBy(*data_columns).agg(
            F.count("*").alias("n_rows"), F.min("ingest_seq").alias("first_seq")
        )
        key_stats = versions.groupBy("id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("first_seq").alias("first_seq"),
        )
        violation = (
            F.when(F.col("id").isNull(), "null_key")
            .when(F.col("n_versions") > 1, "conflict")
            .when(F.col("n_rows") > 1, "repeat")
        )
        return key_stats.filter(violation.isNotNull()).select(
            F.lit(table.collection).alias("collection"),
            "id",
            violation.alias("problem"),
            *key_stats.columns[1:],
        )

    return union_all(check_primary_key(table) for table in schemas.PARENT_TABLES)


def find_foreign_key_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Find non-null foreign key values missing from their parent table, with the row count for each."""

    def check_foreign_key(child: Table, key: str) -> DataFrame:
        key_counts = (
            read_table(child.name)
            .filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("n_rows"))
        )
        return key_counts.join(
            read_table(child.foreign_keys[key]), key, "left_anti"
        ).select(
            F.lit(child.name).alias("child_table"),
            F.lit(key).alias("key_column"),
            F.col(key).alias("missing_id"),
            "n_rows",
        )

    return union_all(
        check_foreign_key(child, key)
        for child in schemas.CHILD_TABLES
        for key in child.foreign_keys
    )
