"""Parse titles and result totals from captured search result pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.dates import week_start
from cinelake.functions.markup import Field, Selector
from cinelake.functions.numbers import page_count, trailing_count
from cinelake.functions.text import linked_title_id, unranked_title
from cinelake.operators.pages import extract_page_fields
from cinelake.operators.relational import number_rows

# The site's listing selectors, search URL template and page size.
ENTRY = Selector("li", "ipc-metadata-list-summary-item")
HEADING = Field(Selector("h3", "ipc-title__text"), take="text")
LINK = Field(Selector("a", "ipc-title-link-wrapper"), take="href")
SEARCH_PATH = "/search/title/?title_type=feature&release_date=%s,%s"
TITLES_PER_LOAD = 50

MISSING_TITLE = "N/A"


def filter_pages_by_release_range(
    pages: DataFrame, release_from: date, release_to: date
) -> DataFrame:
    """Return pages whose search range falls within the given release dates, inclusive."""
    return pages.filter(
        F.col("release_from").between(release_from, release_to)
        & F.col("release_to").between(release_from, release_to)
    )


def filter_weekly_pages(pages: DataFrame) -> DataFrame:
    """Return pages from weekly runs, whose search range is the seven days ending on the run date."""
    return pages.filter(
        (F.col("release_to") == F.col("run_date"))
        & (F.col("release_from") == week_start(F.col("run_date")))
    )


def _with_stated_total(pages: DataFrame, *columns: str) -> DataFrame:
    stated_total = trailing_count(F.col("total_text")).alias("stated_total")
    return pages.select("ingest_seq", "run_date", *columns, stated_total, "html")


def parse_listing_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per title entry, with a zero-based `pos` in page order.

    An entry without a usable link has a null `imdb_id`. `within_total` is false for entries beyond
    the page's stated total, which are recommendations rather than search results.
    """
    parsed = extract_page_fields(
        _with_stated_total(pages), [ENTRY], {"heading": HEADING, "href": LINK}
    )
    entries = parsed.select(
        "ingest_seq",
        "run_date",
        "stated_total",
        F.posexplode("blocks").alias("pos", "entry"),
    )
    return entries.select(
        "ingest_seq",
        "pos",
        "run_date",
        linked_title_id(F.col("entry.href")).alias("imdb_id"),
        F.coalesce(unranked_title(F.col("entry.heading")), F.lit(MISSING_TITLE)).alias(
            "title"
        ),
        "stated_total",
        F.coalesce(F.col("pos") < F.col("stated_total"), F.lit(True)).alias(
            "within_total"
        ),
    )


def deduplicate_titles(entries: DataFrame) -> DataFrame:
    """Return one row per listed movie, numbered by `place` in order of first appearance."""
    valid_entries = entries.filter(F.col("within_total") & F.col("imdb_id").isNotNull())
    movies = valid_entries.groupBy("imdb_id").agg(
        F.min(F.struct("ingest_seq", "pos", "title", "run_date")).alias("first"),
        F.count("*").alias("n_entries"),
        F.count_distinct("run_date").alias("n_runs"),
    )
    ranked = number_rows(
        movies.select("imdb_id", "first.*", "n_entries", "n_runs"),
        [],
        ["ingest_seq", "pos"],
        "place",
    )
    return ranked.select("imdb_id", "place", "title", "run_date", "n_entries", "n_runs")


def get_successful_searches(pages: DataFrame) -> DataFrame:
    """Return the run and search range of pages that list titles or report zero results, excluding error pages."""
    parsed = extract_page_fields(
        _with_stated_total(pages, "release_from", "release_to"),
        [ENTRY],
        {"heading": HEADING},
    )
    return parsed.filter("size(blocks) > 0 OR stated_total = 0").select(
        "run_date", "release_from", "release_to"
    )


def find_incomplete_pages(pages: DataFrame) -> DataFrame:
    """Find pages with no total or fewer titles than stated, with the path and extra loads needed to refetch them."""
    parsed = extract_page_fields(
        _with_stated_total(pages, "release_from", "release_to"),
        [ENTRY],
        {"heading": HEADING},
    )
    total = F.col("stated_total")
    n_entries = F.size("blocks").cast("bigint")
    search_range = [
        F.col(name).cast("string") for name in ("release_from", "release_to")
    ]
    return parsed.filter(total.isNull() | (total > n_entries)).select(
        "ingest_seq",
        "run_date",
        "stated_total",
        n_entries.alias("n_entries"),
        (total - n_entries).alias("n_missing"),
        page_count(total - TITLES_PER_LOAD, TITLES_PER_LOAD).alias("extra_loads"),
        F.format_string(SEARCH_PATH, *search_range).alias("path"),
    )
