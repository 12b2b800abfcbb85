"""The command line: `python -m cinelake <command>`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import tracking
from cinelake.plans.backfill import backfill
from cinelake.plans.delivery import deliver
from cinelake.plans.drain import drain
from cinelake.plans.publication import publish_sql
from cinelake.plans.tracked import RefreshState
from cinelake.plans.warehouse import Warehouse
from cinelake.plans.weekly import WeeklyUpdate
from cinelake.queries import (
    captures,
    loads,
    operations,
    predictions,
    refresh,
    reports,
    tables,
)
from cinelake.session import build_session
from cinelake.sources import files
from cinelake.sources.database import Database
from cinelake.sources.documents import ExportFolder
from cinelake.sources.inputs import InputFolder
from cinelake.streaming.figures import ApiHealth, ReviewCursors, WeeklyReviewCounts
from cinelake.streaming.loads import CastLoad, MovieLoad, ReviewDrain
from cinelake.streaming.weekly import start_capture_stream

SHOWN_ROWS = 50
STREAMING_JOBS = {
    job.name: job
    for job in (
        ReviewDrain,
        MovieLoad,
        CastLoad,
        WeeklyReviewCounts,
        ReviewCursors,
        ApiHealth,
    )
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules that turn a data folder into a DataFrame."""
    return {
        name: function
        for module in (
            captures,
            tables,
            loads,
            refresh,
            operations,
            reports,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    root = f"{options.lake}/warehouse"
    if not files.exists(spark, root):
        raise FileNotFoundError(f"nothing has been loaded into {options.lake}")
    return Warehouse(spark, root)


def _weekly_job(spark: SparkSession, options: argparse.Namespace) -> WeeklyUpdate:
    return WeeklyUpdate(
        spark, options.captures, options.lake, options.top, options.candidates
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(SHOWN_ROWS, truncate=60)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all films of a release range from their captures."""
    backfill(
        spark, options.captures, options.lake, options.release_from, options.release_to
    )


def _weekly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply one weekly run, or all that are captured and not yet applied."""
    job = _weekly_job(spark, options)
    if options.run_date:
        job.run(options.run_date)
    else:
        job.catch_up()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply weekly runs as a fetcher announces them."""
    start_capture_stream(_weekly_job(spark, options), options.every).awaitTermination()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one stored table current from the files that arrive in an inbox."""
    job = STREAMING_JOBS[options.job](InputFolder(spark, options.inbox), options.tables)
    job.start(options.every).awaitTermination()
    _write_or_show(job.read(), options)


def _drain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load collections that another system staged, run by run."""
    staged = InputFolder(spark, options.staged)
    documents = ExportFolder(spark, options.exports) if options.exports else staged
    drain(
        documents,
        Warehouse(spark, f"{options.lake}/warehouse"),
        staged.read("top_popular_movies_details"),
    )


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drain, then win back the rows that were set aside for want of a film, person or genre."""
    loads.recover_rejected_rows(
        spark, options.staged, f"{options.lake}/warehouse"
    ).show()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a SQL script that defines the warehouse tables for other Spark SQL clients."""
    publish_sql(
        _warehouse(spark, options), options.script, temporary=not options.catalog
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over the cursors and the id map of an earlier system, before the first weekly run."""
    earlier = InputFolder(spark, options.state)
    state = RefreshState(Warehouse(spark, f"{options.lake}/warehouse").store)
    state.adopt_cursors(earlier.read("top_popular_movies"))
    state.adopt_id_map(earlier.read("top_popular_movies_details"))


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Send a relational database the warehouse rows that it lacks."""
    properties = (
        json.loads(files.read_text(spark, options.properties))
        if options.properties
        else {}
    )
    deliver(
        _warehouse(spark, options),
        Database(spark, options.url, properties, options.connections),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse tables."""
    _warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(named_queries()[options.name](spark, options.data), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cinelake", description="Film metadata and audience reviews on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *folders: str, **details: object
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **details,
        )
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return added

    ranged = command(_backfill, "captures", "lake")
    ranged.add_argument(
        "--from",
        dest="release_from",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
    )
    ranged.add_argument(
        "--to",
        dest="release_to",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
    )

    weekly = command(_weekly, "captures", "lake")
    follow = command(_follow, "captures", "lake")
    weekly.add_argument("--run-date", type=date.fromisoformat, metavar="DATE")
    for selecting in (weekly, follow):
        selecting.add_argument(
            "--top", type=int, default=tracking.TOP_FILMS, help="films to track"
        )
        selecting.add_argument(
            "--candidates",
            type=int,
            default=tracking.MAX_CANDIDATES,
            help="entries to pick them from",
        )

    stream = command(_stream, "inbox", "tables")
    stream.add_argument("job", choices=STREAMING_JOBS)
    for watching in (follow, stream):
        watching.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 hour'; without it, stop when caught up",
        )

    draining = command(_drain, "staged", "lake")
    draining.add_argument(
        "--exports",
        metavar="FOLDER",
        help="read the collections from these JSON exports instead",
    )
    command(_recover, "staged", "lake")
    publishing = command(_publish, "lake")
    publishing.add_argument("--script", required=True, metavar="FILE")
    publishing.add_argument(
        "--catalog",
        action="store_true",
        help="define lasting views instead of temporary ones",
    )
    command(_adopt, "state", "lake")

    delivery = command(_deliver, "lake")
    delivery.add_argument("--url", required=True, help="the database's JDBC URL")
    delivery.add_argument(
        "--properties",
        metavar="FILE",
        help="a JSON object with the user, password and the like",
    )
    delivery.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )

    sql = command(_sql, "lake")
    sql.add_argument("statement")
    summaries = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in named_queries().items()
    )
    query = command(
        _query,
        "data",
        epilog=f"queries:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query.add_argument("name", choices=named_queries(), metavar="name")
    for reading in (stream, sql, query):
        reading.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result there instead of showing it",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    options.run(SparkSession.getActiveSession() or build_session(), options)
