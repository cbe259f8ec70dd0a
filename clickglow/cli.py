"""Command-line interface for running jobs on archived tables and starting streaming queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickglow.jobs import all_jobs
from clickglow.operators import saved_state
from clickglow.operators.catalog import normalize_catalog, require_unique_ids
from clickglow.session import build_session
from clickglow.settings import WRITE_MODES, Scoring, Serving
from clickglow.sinks.key_value import Connection, KeyValueStore
from clickglow.sinks.table_store import TableStore
from clickglow.sinks.tables import VersionedTable
from clickglow.sources.tables import SCHEMAS
from clickglow.sources.topic import Topic
from clickglow.streaming.recommender import start_recommender
from clickglow.streaming.runner import Runner, await_all
from clickglow.streaming.scorer import checkpointed_state
from clickglow.streaming.shopper import ScorerOptions, TimingMode
from clickglow.streaming.transport import (
    start_offset_ledger,
    start_ingest,
    start_publishing,
)

PROGRAM = "clickglow"

# Each command validates its arguments and returns an action, so errors surface before Spark starts.
SparkAction = Callable[[SparkSession], None]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, job in all_jobs().items():
            print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        action = args.command(args)
    except (ValueError, ImportError, OSError) as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("clickglow").setLevel(logging.INFO)
    action(SparkSession.getActiveSession() or build_session(conf=dict(args.conf)))


def _run(args: argparse.Namespace) -> SparkAction:
    job = all_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    overrides = {
        "scoring": _get_cli_overrides(args, Scoring),
        "serving": _get_cli_overrides(args, Serving),
    }
    job_args = {"output": args.output, "model": args.model, "idle_ms": args.idle_ms}
    options = {name: value for name, value in (job_args | overrides).items() if value}
    for name in options:
        if name not in parameters:
            raise ValueError(f"{args.job} takes no {name} options")
        if name in overrides:
            options[name] = replace(parameters[name].default, **overrides[name])

    def action(spark: SparkSession) -> None:
        result_df = job(spark, args.data, **options)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=60)

    return action


def _build_recommend_action(args: argparse.Namespace) -> SparkAction:
    source = _build_topic(args)
    runner = _build_runner(args)
    scoring = Scoring(**_get_cli_overrides(args, Scoring))
    serving = Serving(**_get_cli_overrides(args, Serving))
    options = ScorerOptions(**_get_cli_overrides(args, ScorerOptions))
    if args.once and options.timing is TimingMode.WALL_CLOCK:
        raise ValueError(
            "wall-clock sweeps never end; --once needs --timing event_clock"
        )
    kv_store = _build_key_value_store(args, serving) if args.store_client else None

    def action(spark: SparkSession) -> None:
        initial_state_df = None
        if args.saved_state:
            initial_state_df = saved_state.decode(
                _read(spark, args.saved_state, "affinity_state")
            )
            quarantine_table = VersionedTable(spark, f"{args.quarantine}/saved_state")
            quarantine_table.replace(
                saved_state.filter_invalid_payloads(initial_state_df)
            )
        store = kv_store or TableStore(spark, args.store_table, serving)
        catalog_df = _catalog(spark, args.catalog)
        quarantine_path = f"{args.quarantine}/messages"
        recommender_args = (source, catalog_df, store, quarantine_path, runner)
        await_all(
            [start_recommender(*recommender_args, scoring, options, initial_state_df)]
        )

    return action


def _build_save_state_action(args: argparse.Namespace) -> SparkAction:
    runner = Runner(PROGRAM, args.checkpoint)
    scoring = Scoring(**_get_cli_overrides(args, Scoring))
    return lambda spark: checkpointed_state(spark, runner, scoring).write.parquet(
        args.saved_state
    )


def _build_publish_action(args: argparse.Namespace) -> SparkAction:
    destination = replace(_build_topic(args), partitions=args.partitions)
    runner = _build_runner(args)

    def action(spark: SparkSession) -> None:
        clicks_df = spark.readStream.schema(SCHEMAS["shop_events"]).parquet(args.events)
        await_all([start_publishing(clicks_df, destination, runner)])

    return action


def _build_ingest_action(args: argparse.Namespace) -> SparkAction:
    source = _build_topic(args)
    runner = _build_runner(args)
    return lambda spark: await_all([start_ingest(spark, source, args.table, runner)])


def _build_account_action(args: argparse.Namespace) -> SparkAction:
    source = _build_topic(args)
    runner = _build_runner(args)

    def action(spark: SparkSession) -> None:
        await_all(
            [
                start_offset_ledger(
                    spark, source, VersionedTable(spark, args.ledger), runner
                )
            ]
        )

    return action


def _get_cli_overrides(args: argparse.Namespace, settings_cls: type) -> dict:
    """Return the fields of a settings dataclass that were set on the command line."""
    values = {
        field.name: getattr(args, field.name, None) for field in fields(settings_cls)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_topic(args: argparse.Namespace) -> Topic:
    kind, _, location = args.topic.partition(":")
    return Topic(kind, location, dict(args.topic_option))


def _build_runner(args: argparse.Namespace) -> Runner:
    return Runner(PROGRAM, args.checkpoint, None if args.once else args.trigger)


def _build_key_value_store(args: argparse.Namespace, serving: Serving) -> KeyValueStore:
    password = args.password_file.read_text().strip() if args.password_file else None
    connection = Connection(**_get_cli_overrides(args, Connection), password=password)
    try:
        return KeyValueStore(
            pkgutil.resolve_name(args.store_client), connection, serving
        )
    except AttributeError as error:
        raise ValueError(f"no such store client: {args.store_client}") from error


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _catalog(spark: SparkSession, path: str) -> DataFrame:
    catalog_df = normalize_catalog(_read(spark, path, "product_catalog"))
    require_unique_ids(catalog_df)
    return catalog_df


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parse_weights(text: str) -> dict[str, float]:
    return {
        name: float(weight) for name, weight in map(_parse_key_value, text.split(","))
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=PROGRAM, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=None)

    def add_command(
        name: str, command: Callable, summary: str, *option_groups: Callable
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting",
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run = add_command("run", _run, "run a job over archived tables", _add_settings_args)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--output", help="the folder for the job's own tables and checkpoints"
    )
    run.add_argument(
        "--model", help="a saved Spark ML pipeline, for the jobs that re-rank"
    )
    run.add_argument(
        "--idle-ms", type=int, help="how long the wall-clock job runs without input"
    )
    run.add_argument(
        "--result", help="a new Parquet folder for the result, instead of a preview"
    )

    summary = "keep the serving store current from a topic"
    recommend = add_command(
        "recommend",
        _build_recommend_action,
        summary,
        _add_stream_args,
        _add_settings_args,
        _add_store_args,
    )
    recommend.add_argument(
        "--catalog", required=True, help="the product catalog, as Parquet"
    )
    recommend.add_argument(
        "--quarantine", required=True, help="the folder for unusable input"
    )
    recommend.add_argument(
        "--saved-state", help="saved state to start a fresh checkpoint from"
    )
    timing_metavar = "{" + ",".join(mode.value for mode in TimingMode) + "}"
    recommend.add_argument(
        "--timing", type=TimingMode, metavar=timing_metavar, help="the scorer's clock"
    )
    recommend.add_argument(
        "--disorder-ms", type=int, help="how long the event clock waits"
    )

    save = add_command(
        "save-state",
        _build_save_state_action,
        "export a recommender's state from its checkpoint",
    )
    save.add_argument(
        "--checkpoint", required=True, help="the checkpoint of the recommender"
    )
    save.add_argument(
        "--saved-state", required=True, help="a new Parquet folder for the state"
    )
    save.add_argument(
        "--half-life-s", type=float, help="the half-life that it ran with"
    )

    publish = add_command(
        "publish",
        _build_publish_action,
        "publish typed clicks to a topic",
        _add_stream_args,
    )
    publish.add_argument("--events", required=True, help="a Parquet folder of clicks")
    publish.add_argument(
        "--partitions", type=int, default=Topic.partitions, help="of a folder"
    )

    ingest = add_command(
        "ingest",
        _build_ingest_action,
        "land a topic as an event table",
        _add_stream_args,
    )
    ingest.add_argument(
        "--table", required=True, help="the folder for events and quarantine"
    )

    account = add_command(
        "account",
        _build_account_action,
        "count a topic's messages, bytes and gaps",
        _add_stream_args,
    )
    account.add_argument("--ledger", required=True, help="the folder for the counts")
    return parser


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("stream").add_argument
    add("--topic", required=True, help="kafka:NAME or folder:PATH")
    add(
        "--topic-option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a connector option",
    )
    add("--checkpoint", required=True, help="the same folder again resumes the stream")
    add("--trigger", default="250 milliseconds", help="how often to look for input")
    add(
        "--once", action="store_true", help="work off the input that is there, then end"
    )


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("scoring and serving").add_argument
    add("--half-life-s", type=float, help="seconds in which a score halves")
    add("--weights", type=_parse_weights, help="such as view=1,cart=4")
    add("--default-weight", type=float, help="the weight of other event types")
    add("--floor", type=float, help="scores below this are forgotten")
    add("--max-tracked", type=int, help="products remembered per shopper")
    add("--top-n", type=int, help="products recommended per shopper")
    add("--sweep-ms", type=int, help="how often an idle shopper's list is refreshed")
    add("--ttl-s", type=int, help="when a list that was not rewritten expires")
    add(
        "--write-mode",
        choices=WRITE_MODES,
        help="many shoppers per request, or transactions",
    )
    add("--flush-users", type=int, help="shoppers per request in batched mode")


def _add_store_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("store")
    backend = group.add_mutually_exclusive_group(required=True)
    backend.add_argument(
        "--store-table", help="keep the store as Parquet tables in this folder"
    )
    backend.add_argument(
        "--store-client", help="a key-value store's client class, as module:Class"
    )
    group.add_argument("--host", default="")
    group.add_argument("--port", type=int)
    group.add_argument("--username")
    group.add_argument(
        "--password-file", type=Path, help="a file that holds the password"
    )
    group.add_argument("--tls", action=argparse.BooleanOptionalAction)
