"""The command line: index a Parquet source, search the index, and keep it in shape.

Run with ``python -m hoursift``, or pass ``hoursift/__main__.py`` to ``spark-submit``.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.functions.hours import Instant, epoch_ms
from hoursift.operators import ingest, late, removal, upkeep
from hoursift.operators.collection import Collection
from hoursift.operators.detached import search_folders
from hoursift.operators.index import Index
from hoursift.operators.postings import refresh_postings
from hoursift.plans.compound import Boolean
from hoursift.plans.fields import KEYWORD, NUMBER, TEXT, Field
from hoursift.plans.phrases import Phrase
from hoursift.plans.query import MatchAll, Query
from hoursift.plans.terms import Term
from hoursift.sources.hourly import window_reader

_TIME_HELP = "epoch milliseconds, an hour label or ISO 8601; UTC unless a zone is given"


def _open_target_index(spark: SparkSession, args: Namespace) -> Index:
    fields = [
        Field(name, kind)
        for kind in (TEXT, KEYWORD, NUMBER)
        for name in getattr(args, kind)
    ]
    return Index(spark, args.index, fields or None, args.max_docs)


def _get_current_time(args: Namespace) -> Instant:
    return datetime.now(UTC) if args.clock is None else args.clock


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line)


def _run_window(spark: SparkSession, args: Namespace) -> None:
    index = _open_target_index(spark, args)
    source = spark.read.parquet(args.source)
    if args.replace:
        hours = upkeep.replace_hours(index, source, start=args.start, end=args.end)
    else:
        hours = ingest.index_window(
            index, window_reader(source), start=args.start, end=args.end
        )
    print(f"hours written: {len(hours)}")


def _run_hourly(spark: SparkSession, args: Namespace) -> None:
    hours_indexed = ingest.index_closed_hours(
        _open_target_index(spark, args),
        window_reader(spark.read.parquet(args.source)),
        start=args.start,
        clock=_get_current_time(args),
        runs=spark.read.parquet(args.runs) if args.runs else None,
    )
    print(f"hours indexed: {hours_indexed}")


def _run_late(spark: SparkSession, args: Namespace) -> None:
    index = Index(spark, args.index)
    source = Collection(spark.read.parquet(args.source), ()).in_hours(
        args.start, args.end
    )
    runs = spark.read.parquet(args.runs) if args.runs else ingest.read_run_log(index)
    print(f"hours added to: {len(late.catch_up(index, source.rows, runs))}")


def _build_query(args: Namespace) -> Query:
    def build_term_queries(words: Sequence[str]) -> list[Term]:
        return [Term(args.field, word) for word in words]

    return Boolean(
        must=[
            MatchAll(),
            *build_term_queries(args.all),
            *(Phrase(args.field, words) for words in args.phrase),
        ],
        should=build_term_queries(args.any),
        must_not=build_term_queries(args.none),
        min_should_match=min(len(args.any), 1),
    )


def _output_hits(hits: DataFrame, args: Namespace) -> None:
    if args.output:
        hits.write.parquet(args.output)
    else:
        _print_rows(hits)


def _run_search(spark: SparkSession, args: Namespace) -> None:
    _output_hits(
        Index(spark, args.index).search(
            _build_query(args), start=args.start, end=args.end
        ),
        args,
    )


def _run_search_folders(spark: SparkSession, args: Namespace) -> None:
    _output_hits(search_folders(spark, _build_query(args), args.folders), args)


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    retention = timedelta(hours=args.keep_hours)
    _print_rows(
        removal.expire(
            Index(spark, args.index), clock=_get_current_time(args), retention=retention
        )
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    index = Index(spark, args.index, max_docs=args.max_docs)
    print(f"hours compacted: {len(upkeep.compact(index, args.start, args.end))}")
    upkeep.compact_side_tables(index)


def _run_postings(spark: SparkSession, args: Namespace) -> None:
    print(f"hours refreshed: {len(refresh_postings(Index(spark, args.index)))}")


def _run_stats(spark: SparkSession, args: Namespace) -> None:
    _print_rows(upkeep.hour_stats(Index(spark, args.index)).orderBy("date"))


def _run_retired(spark: SparkSession, args: Namespace) -> None:
    index = Index(spark, args.index)
    if args.details:
        _print_rows(removal.list_leftover_folders(index))
    else:
        for folder in index.store.retired_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    index_options = ArgumentParser(add_help=False)
    index_options.add_argument("index", help="the index's folder")

    range_options = ArgumentParser(add_help=False)
    range_options.add_argument(
        "--start", type=epoch_ms, help=f"in the first hour: {_TIME_HELP}"
    )
    range_options.add_argument("--end", type=epoch_ms, help="in the last hour")

    shard_options = ArgumentParser(add_help=False)
    shard_options.add_argument(
        "--max-docs", type=int, help="per shard: 1000 at first, or 0 for no cap"
    )

    source_options = ArgumentParser(add_help=False, parents=[shard_options])
    source_options.add_argument(
        "--source", required=True, help="Parquet records with timestamp and date"
    )
    source_options.add_argument(
        "--start", type=epoch_ms, required=True, help=_TIME_HELP
    )
    for kind in (TEXT, KEYWORD, NUMBER):
        source_options.add_argument(
            f"--{kind}", nargs="+", default=[], help=f"the {kind} fields"
        )

    query_options = ArgumentParser(add_help=False)
    query_options.add_argument("--field", default="text")
    for quantifier in ("all", "any", "none"):
        query_options.add_argument(
            f"--{quantifier}", nargs="+", default=[], help=f"{quantifier} of these"
        )
    query_options.add_argument(
        "--phrase", nargs="+", action="append", default=[], help="terms in a row"
    )
    query_options.add_argument("--output", help="a new folder for the hits")

    parser = ArgumentParser(prog="hoursift", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[index_options, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    window_parser = add_command(
        "window", _run_window, "index the records of one time window", source_options
    )
    window_parser.add_argument(
        "--end", type=epoch_ms, required=True, help="the first instant left out"
    )
    window_parser.add_argument(
        "--replace", action="store_true", help="replace these hours, by label"
    )

    hourly_parser = add_command(
        "hourly",
        _run_hourly,
        "index every closed hour that is not done yet",
        source_options,
    )
    hourly_parser.add_argument(
        "--clock", type=epoch_ms, help="what time it is; by default now"
    )
    hourly_parser.add_argument(
        "--runs", help="a Parquet log of earlier runs, whose hours are skipped"
    )

    late_parser = add_command(
        "late",
        _run_late,
        "add records that came after their hour was indexed",
        range_options,
    )
    late_parser.add_argument(
        "--source", required=True, help="Parquet records with received_ms"
    )
    late_parser.add_argument(
        "--runs", help="a Parquet log of runs; by default the index's own"
    )

    add_command(
        "search",
        _run_search,
        "return every match, as JSON lines or Parquet",
        range_options,
        query_options,
    )
    folders_parser = subparsers.add_parser(
        "search-folders", help="search hour folders", parents=[query_options]
    )
    folders_parser.add_argument(
        "folders", nargs="+", help="copies of folders named date=<label>"
    )
    folders_parser.set_defaults(run=_run_search_folders)

    add_command(
        "compact",
        _run_compact,
        "merge small shards and side tables",
        range_options,
        shard_options,
    )
    add_command("postings", _run_postings, "bring the inverted index up to date")
    add_command("stats", _run_stats, "report documents and shards per hour")

    expire_parser = add_command(
        "expire", _run_expire, "drop the hours that have passed a retention period"
    )
    expire_parser.add_argument(
        "--keep-hours", type=int, required=True, help="the retention"
    )
    expire_parser.add_argument(
        "--clock", type=epoch_ms, help="what time it is; by default now"
    )

    retired_parser = add_command(
        "retired", _run_retired, "list the folders that can be deleted"
    )
    retired_parser.add_argument(
        "--details", action="store_true", help="with cause, size and documents"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments are rejected before Spark starts."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("hoursift").config(
        "spark.ui.enabled", "false"
    )
    args.run(builder.getOrCreate(), args)
