"""Extract reviews, totals and cursors from captured review pages in the modern and legacy layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.dates import legacy_page_date, modern_page_date
from cinelake.functions.markup import Field, Selector
from cinelake.functions.numbers import (
    abbreviated_count,
    parse_helpful_votes,
    leading_count,
)
from cinelake.operators.pages import extract_page_fields
from cinelake.operators.relational import last_per_key, join_lookup
from cinelake.schemas import PLACEHOLDERS, REVIEW_FIELDS

# HTML selectors for the site's two review page layouts.
MODERN_SELECTORS = {
    "block": Selector("article", "user-review-item"),
    "review_summary": Selector("h3", "ipc-title__text"),
    "review_text": Selector("div", "ipc-html-content-inner-div"),
    "rating": Selector("span", "ipc-rating-star--rating"),
    "author": Selector("a", attribute=("data-testid", "author-link")),
    "review_date": Selector("li", "review-date"),
    "helpful": Selector("span", "ipc-voting__label__count--up"),
    "not_helpful": Selector("span", "ipc-voting__label__count--down"),
    "total": Selector("div", attribute=("data-testid", "tturv-total-reviews")),
}
LEGACY_SELECTORS = {
    "block": Selector("div", "lister-item mode-detail imdb-user-review"),
    "review_summary": Selector("a", "title"),
    "review_text": Selector("div", "text show-more__control"),
    "rating": Selector("span", inside=Selector("span", "rating-other-user-rating")),
    "author": Selector("a", inside=Selector("span", "display-name-link")),
    "review_date": Selector("span", "review-date"),
    "helpful": Selector("div", "actions text-muted"),
    "not_helpful": Selector("div", "actions text-muted"),
    "total": Selector("span", inside=Selector("div", attribute=("class", "header"))),
}
LAYOUTS = {"modern": MODERN_SELECTORS, "legacy": LEGACY_SELECTORS}

CURSOR_COLUMNS = (
    "run_date",
    "imdb_id",
    "page_seq",
    "total_reviews",
    "last_date_review",
)
REVIEW_KEY_FIELDS = ("author", "review_date", "review_summary", "review_text")


def _extract_review_blocks(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    block_fields = {
        f"{layout}_{name}": Field(LAYOUTS[layout][name])
        for layout in LAYOUTS
        for name in fields
    }
    page_fields = {
        f"{layout}_total": Field(LAYOUTS[layout]["total"], take="text")
        for layout in LAYOUTS
    }
    return extract_page_fields(
        pages.select("ingest_seq", "run_date", "imdb_id", "html"),
        [MODERN_SELECTORS["block"], LEGACY_SELECTORS["block"]],
        block_fields | {"legacy_rating": Field(LEGACY_SELECTORS["rating"])},
        page_fields | {"modern_block": Field(MODERN_SELECTORS["block"], take="class")},
    )


def _is_legacy(block: Column) -> Column:
    """Return true if the page has no modern blocks, or if legacy markup is nested inside this modern block."""
    return F.col("modern_block").isNull() | block["legacy_rating"].isNotNull()


def _parse_field(block: Column, name: str) -> Column:
    """Parse one typed review field from a raw block according to the block's layout."""
    modern = block[f"modern_{name}"]
    legacy = block[f"legacy_{name}"]
    if name in PLACEHOLDERS:
        return F.coalesce(
            F.when(_is_legacy(block), legacy).otherwise(modern),
            F.lit(PLACEHOLDERS[name]),
        )
    if name == "review_date":
        return F.when(_is_legacy(block), legacy_page_date(legacy)).otherwise(
            modern_page_date(modern)
        )
    upvotes, downvotes = parse_helpful_votes(legacy)
    modern_votes = F.when(modern.isNull(), 0).otherwise(abbreviated_count(modern))
    return F.when(
        _is_legacy(block), upvotes if name == "helpful" else downvotes
    ).otherwise(modern_votes)


def page_reviews(pages: DataFrame) -> DataFrame:
    """Return one row per review block, with a 0-based `pos` in page order.

    Missing elements default to a placeholder, a null date or zero votes. Unparseable values become null.
    """
    page_keys = ("run_date", "imdb_id")
    blocks = _extract_review_blocks(pages, REVIEW_FIELDS).select(
        "ingest_seq",
        *page_keys,
        "modern_block",
        F.posexplode("blocks").alias("pos", "block"),
    )
    block = F.col("block")
    layout = F.when(_is_legacy(block), "legacy").otherwise("modern").alias("layout")
    return blocks.select(
        "ingest_seq",
        "pos",
        *page_keys,
        layout,
        *(_parse_field(block, name).alias(name) for name in REVIEW_FIELDS),
    )


def parse_pages(pages: DataFrame, fields: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """Return one row per page with its cursor, `n_reviews` and a `reviews` array of `fields` in page order.

    The cursor consists of the page's reported total (0 if unparseable) and the first review date in
    page order. That date is not the latest when an old review is pinned to the top.
    """
    total = F.coalesce(
        leading_count(F.col("modern_total")), leading_count(F.col("legacy_total"))
    )
    reviews = F.transform(
        "blocks",
        lambda block: F.struct(
            *(_parse_field(block, name).alias(name) for name in fields)
        ),
    )
    parsed_pages = _extract_review_blocks(pages, fields).select(
        "run_date",
        "imdb_id",
        F.col("ingest_seq").alias("page_seq"),
        F.coalesce(total, F.lit(0)).alias("total_reviews"),
        total.isNotNull().alias("states_total"),
        F.size("blocks").cast("bigint").alias("n_reviews"),
        reviews.alias("reviews"),
    )
    first_date = F.get(F.array_compact("reviews.review_date"), 0)
    return parsed_pages.withColumn(
        "last_date_review", F.when(F.col("total_reviews") > 0, first_date)
    )


def extract_page_cursors(pages: DataFrame) -> DataFrame:
    """Return the output of `parse_pages` without `reviews`, which avoids decoding review text."""
    return parse_pages(pages, ["review_date"]).drop("reviews")


def latest_page_per_run(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest parsed page per run and film, even if it is an error page."""
    return last_per_key(parsed_pages, ["run_date", "imdb_id"], "page_seq")


def filter_pages_with_reviews(parsed_pages: DataFrame) -> DataFrame:
    """Keep the pages that yield a review document: those with a positive total and at least one review."""
    return parsed_pages.filter((F.col("total_reviews") > 0) & (F.col("n_reviews") > 0))


def compute_completeness(cursors: DataFrame, stored_cursors: DataFrame) -> DataFrame:
    """For each page cursor, count the reviews expected beyond the film's stored total and how many are missing."""
    stored_totals = stored_cursors.select(
        "imdb_id", F.col("total_reviews").alias("stored_total")
    )
    n_expected = F.greatest(
        F.col("total_reviews") - F.coalesce("stored_total", F.lit(0)), F.lit(0)
    )
    return join_lookup(cursors, stored_totals, ["imdb_id"], "left").select(
        "run_date",
        "imdb_id",
        "total_reviews",
        n_expected.alias("n_wanted"),
        F.col("n_reviews").alias("n_extracted"),
        F.greatest(n_expected - F.col("n_reviews"), F.lit(0)).alias("n_missing"),
    )


def _fingerprint_reviews(parsed_pages: DataFrame) -> DataFrame:
    """Replace `reviews` with distinct key hashes (`identities`) and each hash plus its first vote counts (`voted`)."""

    def build_fingerprint(review: Column, pos: Column) -> Column:
        key_hash = F.sha2(
            F.to_json(
                F.struct(*(review[name].alias(name) for name in REVIEW_KEY_FIELDS))
            ),
            256,
        )
        votes = F.array(review["helpful"], review["not_helpful"]).cast("string")
        return F.struct(
            key_hash.alias("identity"), pos.alias("pos"), votes.alias("votes")
        )

    fingerprints = F.col("marks")
    deduplicated = F.filter(
        fingerprints,
        lambda fp, i: ~fp["identity"].eqNullSafe(
            F.get(fingerprints, i - 1)["identity"]
        ),
    )
    fingerprinted = parsed_pages.withColumn(
        "marks", F.sort_array(F.transform("reviews", build_fingerprint))
    ).withColumn("marks", deduplicated)
    with_votes = F.transform(
        fingerprints, lambda fp: F.concat(fp["identity"], fp["votes"])
    )
    return fingerprinted.select(
        "run_date",
        "imdb_id",
        "page_seq",
        "total_reviews",
        fingerprints["identity"].alias("identities"),
        with_votes.alias("voted"),
    )


def diff_consecutive_pages(parsed_pages: DataFrame) -> DataFrame:
    """Count the reviews that were added, were removed or had vote changes between a film's consecutive runs.

    Only fingerprints are shuffled, and each film's window partition has one row per run date.
    """
    pages = latest_page_per_run(_fingerprint_reviews(parsed_pages))
    window = Window.partitionBy("imdb_id").orderBy("run_date")
    previous = F.lag(F.struct("run_date", "total_reviews", "identities", "voted")).over(
        window
    )
    n_retained = F.size(F.array_intersect("identities", "before.identities")).cast(
        "bigint"
    )
    pairs = (
        pages.withColumn("before", previous)
        .filter(F.col("before").isNotNull())
        .withColumn("n_kept", n_retained)
    )
    return pairs.select(
        "imdb_id",
        "run_date",
        F.col("before.run_date").alias("previous_run"),
        (F.col("total_reviews") - F.col("before.total_reviews")).alias("total_change"),
        (F.size("identities") - F.col("n_kept")).alias("n_added"),
        (F.size("before.identities") - F.col("n_kept")).alias("n_gone"),
        (F.col("n_kept") - F.size(F.array_intersect("voted", "before.voted"))).alias(
            "n_revoted"
        ),
    )
