"""CLI with one subcommand per job, from importing a ``model`` to publishing the product ``master``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmark.plans.master import publish_product_master
from shelfmark.plans.refresh import IncompleteArchiveError, publish_archived
from shelfmark.plans.serving import Matcher
from shelfmark.queries.index import discover_queries
from shelfmark.queries.inputs import OPTIONS
from shelfmark.session import session_builder
from shelfmark.settings import PRESETS, RunSettings, preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.pretrained import import_model
from shelfmark.sources.scratch import scratch_scope
from shelfmark.sources.stores import CatalogStore, FolderStore, Store
from shelfmark.sources.text_model import EMBED_TYPES, TextModel
from shelfmark.streaming.jobs import JOB_NAMES, StreamJobs
from shelfmark.taxonomy import DESC_TYPES

SETTING_OPTIONS = (
    "refresh_date",
    "desc_type",
    "embed_type",
    "threshold",
    "train_fraction",
    "evaluate",
    "publish",
)
INPUT_HELP = "folder that holds the input tables as <table>.parquet"
MODEL_HELP = "folder of a saved text model to use instead of the input's model tables"
DATABASE_HELP = (
    "[catalog.]database that holds the input tables and gets the output tables"
)
NETWORK_HELP = "folder with model.onnx and tokenizer.json"


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    options = build_argument_parser().parse_args(argv)
    options.command(options)


def build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfmark", description="Propose categories for unlabelled products."
    )
    subparsers = parser.add_subparsers(required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "taxonomy",
        choices=PRESETS,
        help="the taxonomy to work on, which also picks the defaults",
    )
    common_parser.add_argument(
        "--desc-type",
        choices=DESC_TYPES,
        help="match on the short or on the long description",
    )
    common_parser.add_argument(
        "--embed-type", choices=EMBED_TYPES, help="how a description becomes a vector"
    )
    common_parser.add_argument(
        "--threshold", type=float, help="lowest score that counts; -1 keeps all pairs"
    )
    common_parser.add_argument(
        "--train-fraction",
        type=float,
        help="share of the labelled products that is not held out",
    )
    model_group = common_parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--model", help=f"{MODEL_HELP}, which also sets the default --embed-type"
    )
    model_group.add_argument(
        "--network", help=f"{NETWORK_HELP}, which implies --embed-type onnx"
    )

    model_parser = subparsers.add_parser(
        "model", help="build a text model from published word vectors"
    )
    model_parser.set_defaults(command=_build_model)
    model_parser.add_argument(
        "--vectors",
        required=True,
        help="text file in the format of GloVe, word2vec or fastText",
    )
    model_parser.add_argument(
        "--lemmas",
        help="text file with lines like 'dried<tab>dry' or 'dry -> dried dries'",
    )
    stop_words_group = model_parser.add_mutually_exclusive_group()
    stop_words_group.add_argument(
        "--stop-words", help="text file with a word on each line"
    )
    stop_words_group.add_argument(
        "--language",
        default="english",
        help="language of built-in stop words (default: english)",
    )
    model_parser.add_argument(
        "--output",
        required=True,
        help="root of the dated folder that is printed, to pass as --model",
    )
    model_parser.add_argument("--refresh-date", help="YYYY-MM-DD (default: today)")

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="evaluate and publish candidate categories",
    )
    refresh_parser.set_defaults(command=_refresh)
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help=INPUT_HELP)
    source_group.add_argument("--database", help=DATABASE_HELP)
    refresh_parser.add_argument(
        "--output",
        required=True,
        help="folder for the dated archive and, with --input, the tables",
    )
    refresh_parser.add_argument("--refresh-date", help="YYYY-MM-DD (default: today)")
    refresh_parser.add_argument(
        "--evaluate",
        action=argparse.BooleanOptionalAction,
        help="log the hold-out accuracy",
    )
    refresh_parser.add_argument(
        "--publish",
        action=argparse.BooleanOptionalAction,
        help="replace the published candidates",
    )

    rollback_parser = subparsers.add_parser(
        "rollback", help="publish an earlier date's archived candidates again"
    )
    rollback_parser.set_defaults(command=_roll_back)
    rollback_parser.add_argument("taxonomy", choices=PRESETS)
    rollback_parser.add_argument(
        "--output", required=True, help="the --output of the refresh runs"
    )
    rollback_parser.add_argument("--database", help="their --database, if they had one")
    rollback_parser.add_argument(
        "--refresh-date", required=True, help="YYYY-MM-DD of the run to go back to"
    )

    match_parser = subparsers.add_parser(
        "match",
        parents=[common_parser],
        help="store each unlabelled product's best match",
    )
    match_parser.set_defaults(command=_match)
    match_parser.add_argument("--input", required=True, help=INPUT_HELP)
    match_parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, which must not exist yet",
    )

    master_parser = subparsers.add_parser(
        "master", help="publish every product with its path in both taxonomies"
    )
    master_parser.set_defaults(command=_publish_master)
    master_parser.add_argument("--input", required=True, help=INPUT_HELP)
    master_parser.add_argument(
        "--output", required=True, help="folder whose table product_master is replaced"
    )
    for name in PRESETS:
        master_parser.add_argument(f"--{name}-model", help=MODEL_HELP)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[common_parser],
        help="process the files that have arrived, then stop",
    )
    stream_parser.set_defaults(command=_stream)
    stream_parser.add_argument("job", choices=JOB_NAMES)
    stream_parser.add_argument("--input", required=True, help=INPUT_HELP)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files arrive under <table>/",
    )
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder for this taxonomy's results and checkpoints",
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query and store its result as Parquet"
    )
    query_parser.set_defaults(command=_query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the names that `list` shows",
    )
    query_parser.add_argument("--input", required=True, help=INPUT_HELP)
    query_parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, which must not exist yet",
    )
    query_parser.add_argument("--model", help=MODEL_HELP)
    query_parser.add_argument("--network", help=NETWORK_HELP)
    query_parser.add_argument(
        "--threshold",
        type=float,
        help="lowest score that counts, for queries that have one",
    )
    query_parser.add_argument(
        "--refresh-date", help="YYYY-MM-DD, for queries that make a dated run"
    )
    query_parser.add_argument(
        "--model-output",
        help="root of the dated archive, for queries that save a model",
    )

    subparsers.add_parser(
        "list", help="describe the ready-made queries and streaming jobs"
    ).set_defaults(command=_list_jobs_and_queries)
    return parser


def _settings(options: argparse.Namespace) -> RunSettings:
    overrides = {
        name: value
        for name in SETTING_OPTIONS
        if (value := getattr(options, name, None)) is not None
    }
    try:
        return preset(options.taxonomy, **overrides)
    except ValueError as error:
        raise SystemExit(f"shelfmark: {error}") from None


def _create_matcher(
    options: argparse.Namespace, settings: RunSettings, inputs: Store
) -> Matcher:
    if options.model:
        saved_matcher = Matcher.load(options.model, settings, inputs)
        return (
            Matcher(saved_matcher.model.using(options.embed_type), settings, inputs)
            if options.embed_type
            else saved_matcher
        )
    embed_type = options.embed_type or (
        "onnx" if options.network else settings.embed_type
    )
    return Matcher(
        TextModel.read(inputs, embed_type, settings.norm_p, options.network),
        settings,
        inputs,
    )


def _create_outputs(options: argparse.Namespace, spark: SparkSession) -> Outputs:
    if options.database:
        return Outputs(CatalogStore(spark, options.database), options.output)
    return Outputs.under(spark, options.output)


def _get_spark_session(*app_name_parts: str) -> SparkSession:
    return session_builder(" ".join(["shelfmark", *app_name_parts])).getOrCreate()


def _build_model(options: argparse.Namespace) -> None:
    model_kwargs = {
        name: getattr(options, name)
        for name in ("vectors", "lemmas", "stop_words", "language", "refresh_date")
    }
    print(import_model(_get_spark_session("model"), options.output, **model_kwargs))


def _refresh(options: argparse.Namespace) -> None:
    settings = _settings(options)
    spark = _get_spark_session(options.taxonomy, "refresh")
    outputs = _create_outputs(options, spark)
    inputs = outputs.tables if options.database else FolderStore(spark, options.input)
    _create_matcher(options, settings, inputs).refresh(outputs).run()


def _roll_back(options: argparse.Namespace) -> None:
    settings = _settings(options)
    outputs = _create_outputs(options, _get_spark_session(options.taxonomy, "rollback"))
    try:
        publish_archived(outputs, settings.taxonomy, settings.refresh_date)
    except IncompleteArchiveError as error:
        raise SystemExit(f"shelfmark: {error}") from None


def _match(options: argparse.Namespace) -> None:
    settings = _settings(options)
    inputs = FolderStore(_get_spark_session(options.taxonomy, "match"), options.input)
    with scratch_scope(inputs.spark):
        matches_df = _create_matcher(options, settings, inputs).best_categories()
        settings.taxonomy.with_stored_names(matches_df).write.parquet(
            options.output, mode="errorifexists"
        )


def _publish_master(options: argparse.Namespace) -> None:
    inputs = FolderStore(_get_spark_session("master"), options.input)

    def build_matcher(name: str) -> Matcher:
        settings = preset(name)
        model_path = getattr(options, f"{name}_model")
        model = (
            TextModel.load(inputs.spark, model_path)
            if model_path
            else TextModel.read(inputs, settings.embed_type)
        )
        return Matcher(model, settings, inputs)

    publish_product_master(
        *map(build_matcher, PRESETS), Outputs.under(inputs.spark, options.output).tables
    )


def _stream(options: argparse.Namespace) -> None:
    settings = _settings(options)
    inputs = FolderStore(
        _get_spark_session(options.taxonomy, options.job), options.input
    )
    if options.model or options.network:
        jobs = _create_matcher(options, settings, inputs).streams(
            options.landing, options.output
        )
    else:
        jobs = StreamJobs(settings, inputs, options.landing, options.output)
    with scratch_scope(inputs.spark):
        getattr(jobs, options.job)().catch_up()


def _query(options: argparse.Namespace) -> None:
    spark = _get_spark_session(options.name)
    conf_overrides = {
        key: str(value)
        for name, key in OPTIONS.items()
        if (value := getattr(options, name)) is not None
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        with scratch_scope(spark):
            discover_queries()[options.name](spark, options.input).write.parquet(
                options.output, mode="errorifexists"
            )
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


def _list_jobs_and_queries(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"query  {name:26}{query.__doc__}")
    for name in JOB_NAMES:
        print(f"stream {name:26}{getattr(StreamJobs, name).__doc__}")
