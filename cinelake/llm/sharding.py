"""Table sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hashes share a prefix of `depth` bits. It splits on the next bit only when it
exceeds the byte limit, so appending rows rewrites only the shards that overflow. A bucket's id is its prefix
with a leading 1 bit: the root bucket is 1, and the children of bucket b are 2b and 2b + 1.

The first `KEY_BITS` bits of the hash come from the key, so shards can be looked up by key in the shard directory.
The remaining bits come from the whole row, so rows with the same key can still be split across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.frames import broadcast_if_small, row_bytes, stored_steps
from cinelake.operators.relational import join_lookup, union_all
from cinelake.sources import files
from cinelake.sources.workspace import save

KEY_BITS, HASH_BITS = 40, 60
BITS_PER_PASS = 10


def _key_prefix(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key.cast("string")), 64 - KEY_BITS) + (
        1 << KEY_BITS
    )


def _bucket_address(df: DataFrame, key: str) -> Column:
    """Return each row's bucket id at the maximum depth."""
    row_hash = F.xxhash64(*(F.col(f"`{name}`").cast("string") for name in df.columns))
    suffix_bits = HASH_BITS - KEY_BITS
    return F.shiftleft(_key_prefix(F.col(key)), suffix_bits) + F.shiftrightunsigned(
        row_hash, 64 - suffix_bits
    )


def _split_buckets(sizes: DataFrame, min_depth: int, max_bytes: int) -> DataFrame:
    """Split buckets at `min_depth` by up to `BITS_PER_PASS` bits, stopping once each fits within `max_bytes`.

    A single histogram at the deepest level is rolled up to get the sizes at all other levels. A bucket is
    marked `open` if it needs further splitting, which requires at least two distinct addresses.
    """
    max_depth = min_depth + BITS_PER_PASS
    agg_exprs = [F.sum("n_rows"), F.sum("n_bytes"), F.min("low"), F.max("high")]
    stat_cols = ["n_rows", "n_bytes", "low", "high"]
    with_bounds = sizes.withColumns({"low": F.col("address"), "high": F.col("address")})
    histogram = (
        with_bounds.groupBy(F.shiftright("address", HASH_BITS - max_depth))
        .agg(*agg_exprs)
        .toDF("cell", *stat_cols)
    )
    levels = histogram.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    bucket_stats = levels.groupBy(
        F.expr(f"shiftright(cell, {max_depth} - depth)"), "depth"
    ).agg(*agg_exprs)
    must_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    buckets = (
        bucket_stats.toDF("shard", "depth", *stat_cols)
        .withColumn("open", must_split)
        .drop("low", "high")
    )

    children = buckets.filter("open").select(
        F.explode(F.expr("array(2 * shard, 2 * shard + 1)")).alias("shard")
    )
    reachable = buckets.filter(F.col("depth") == min_depth).unionByName(
        buckets.join(children, "shard", "left_semi")
    )
    return reachable.filter(~F.col("open") | (F.col("depth") == max_depth))


def _row_sizes(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        _bucket_address(df, key).alias("address"),
        F.lit(1).alias("n_rows"),
        row_bytes(df).alias("n_bytes"),
    )


def _assign_shards(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `shard` by matching each row's `address` prefix against the shard directory, dropping unmatched rows."""
    depths = directory.agg(F.collect_set("depth")).first()[0]
    prefixes = F.array(
        *(F.shiftright("address", HASH_BITS - depth) for depth in depths or [0])
    )
    candidates = df.withColumn("shard", F.explode(prefixes))
    return candidates.join(broadcast_if_small(directory.select("shard")), "shard")


def _write_directory(sizes: DataFrame, max_bytes: int, path: str) -> DataFrame:
    with stored_steps(sizes.sparkSession) as materialize:
        sizes, leaf_buckets = materialize(sizes), []
        for depth in range(0, HASH_BITS, BITS_PER_PASS):
            buckets = materialize(_split_buckets(sizes, depth, max_bytes))
            leaf_buckets.append(buckets.filter("NOT open").drop("open"))
            if buckets.filter("open").isEmpty():
                break
            assigned = sizes.withColumn(
                "shard", F.shiftright("address", HASH_BITS - depth - BITS_PER_PASS)
            )
            sizes = materialize(
                join_lookup(
                    assigned, buckets.filter("open").select("shard"), ["shard"]
                ).drop("shard")
            )
        return save(
            union_all(leaf_buckets).withColumn(
                "oversized", F.col("n_bytes") > max_bytes
            ),
            path,
        )


def _write_rows(
    df: DataFrame, directory: DataFrame, path: str, manifest: dict
) -> ShardedTable:
    """Write one file per shard that receives rows, then write the manifest."""
    with_address = df.select(
        F.struct("*").alias("row"),
        _bucket_address(df, manifest["key"]).alias("address"),
    )
    partitioned = _assign_shards(with_address, directory).repartition(
        directory.count() or 1, "shard"
    )
    sharded = partitioned.sortWithinPartitions("shard", "address").select(
        "row.*", "shard"
    )
    sharded.write.partitionBy("shard").parquet(f"{path}/rows", compression="zstd")
    files.write_json_atomic(
        df.sparkSession,
        f"{path}/manifest.json",
        manifest | {"schema": sharded.schema.jsonValue()},
    )
    return ShardedTable(df.sparkSession, path)


def _filter_by_shards(df: DataFrame, shards: DataFrame) -> DataFrame:
    """Filter `df` to the given shards. The predicate on shard ids triggers dynamic partition pruning."""
    shard_ids = broadcast_if_small(shards.select("shard").filter("shard > 0"))
    return df.join(shard_ids, "shard", "left_semi").select(
        *(f"`{name}`" for name in df.columns)
    )


@dataclass(frozen=True)
class ShardedTable:
    """A sharded table stored in `folder`."""

    spark: SparkSession
    folder: str

    def _manifest(self) -> dict:
        return files.read_json(self.spark, f"{self.folder}/manifest.json")

    def directory(self) -> DataFrame:
        """Return one row per non-empty shard, with its id (`shard`), `depth`, `n_rows`, `n_bytes` and `oversized`."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def _written(self) -> DataFrame:
        """Read all data files of this table and the tables it extends, including shards that have since been split."""
        manifest = self._manifest()
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return union_all(
            reader.parquet(f"{path}/rows")
            for path in [*manifest["extends"], self.folder]
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `shard` column."""
        return (
            _filter_by_shards(self._written(), self.directory())
            if self._manifest()["extends"]
            else self._written()
        )

    def find(self, value: object) -> DataFrame:
        """Return the rows whose key equals `value`, scanning only the matching shards in the shard directory."""
        df, key = self._written(), self._manifest()["key"]
        lookup_key = F.lit(value).cast(df.schema[key].dataType)
        common_bits = f"least(depth, {KEY_BITS})"
        prefix_match = f"shiftright(shard, depth - {common_bits}) = shiftright(prefix, {KEY_BITS} - {common_bits})"
        shards = (
            self.directory()
            .withColumn("prefix", _key_prefix(lookup_key))
            .filter(prefix_match)
            .select("shard")
            .collect()
        )
        return df.filter(
            F.col("shard").isin([row.shard for row in shards])
            & F.col(key).eqNullSafe(lookup_key)
        )

    def extend(self, df: DataFrame, path: str) -> ShardedTable:
        """Create a new table with `df` appended, producing the same shards as a full rewrite.

        Only the new rows and the rows of split shards are written to the new `path`. All other files are
        shared with this table, which is left unchanged. Columns not in the table's schema are ignored.
        """
        manifest = self._manifest()
        old_directory = self.directory()
        existing = self._written()
        key = manifest["key"]
        max_bytes = manifest["max_bytes"]
        df = df.to(existing.drop("shard").schema)
        with stored_steps(self.spark) as materialize:
            new_sizes = materialize(_row_sizes(df, key))
            deltas = (
                _assign_shards(new_sizes, old_directory)
                .groupBy("shard")
                .agg(F.sum("n_bytes").alias("added"))
            )
            overflowing = materialize(
                old_directory.join(deltas, "shard").filter(
                    F.col("n_bytes") + F.col("added") > max_bytes
                )
            )
            # Avoid scanning shards that still fit: represent each by its totals at its lowest address.
            min_address = F.expr(f"shiftleft(shard, {HASH_BITS} - depth)").alias(
                "address"
            )
            retained_sizes = old_directory.join(
                overflowing, "shard", "left_anti"
            ).select(min_address, "n_rows", "n_bytes")
            sizes = union_all(
                [
                    new_sizes,
                    retained_sizes,
                    _row_sizes(
                        _filter_by_shards(existing, overflowing).drop("shard"), key
                    ),
                ]
            )
            directory = _write_directory(sizes, max_bytes, f"{path}/directory")
            split_shards = materialize(
                overflowing.join(directory, "shard", "left_anti")
            )
            rows_to_write = df.unionByName(
                _filter_by_shards(existing, split_shards).drop("shard")
            )
            return _write_rows(
                rows_to_write,
                directory,
                path,
                manifest | {"extends": [*manifest["extends"], self.folder]},
            )


def write_shards(
    df: DataFrame, path: str, *, key: str = "doc_id", max_bytes: int = 32 << 20
) -> ShardedTable:
    """Write `df` to a new `path` as one Parquet file per shard, each at most `max_bytes` as measured by `row_bytes`.

    A single row or group of identical rows over the limit cannot be split, so it gets its own shard, marked
    `oversized`. All rows are preserved, including duplicates. Null is treated as a regular key, and an
    existing `shard` column is replaced. Empty input produces no shards. The rows are shuffled once.
    The manifest is written last, so a missing manifest indicates an incomplete write.
    """
    df = df.drop("shard")
    directory = _write_directory(_row_sizes(df, key), max_bytes, f"{path}/directory")
    return _write_rows(
        df, directory, path, {"key": key, "max_bytes": max_bytes, "extends": []}
    )
