"""Train and evaluate sentiment classifiers and clusters on a feed of posts."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.text import ENGLISH_STOP_WORDS
from moodmill.models import ModelKey, cluster_key
from moodmill.operators import model_reports
from moodmill.operators.sampling import EXPORT_LIMIT, HOLDOUT_SHARE
from moodmill.plans.registry import QUERIES
from moodmill.session import build_session
from moodmill.settings import (
    CLASSIFIER_BATCH_SIZE,
    CLUSTER_BATCH_SIZE,
    FEATURE_BITS,
    N_CLUSTERS,
    SHARD_ROWS,
)
from moodmill.sources import feeds, tables
from moodmill.storage.model_store import KEY_COLUMNS, RESET_TARGETS, ModelStore
from moodmill.streaming import classifiers, clusters, records
from moodmill.streaming.batches import Limits

Command = Callable[[SparkSession, Namespace], DataFrame]


def create_feed(spark: SparkSession, args: Namespace) -> feeds.Feed:
    if args.socket:
        feed = feeds.socket_feed(spark, *args.socket)
    elif args.text_folder:
        feed = feeds.text_feed(
            spark, args.text_folder, args.follow, args.files_per_read
        )
    else:
        feed = feeds.table_feed(
            spark, args.feed_table, args.follow, args.files_per_read
        )
    return replace(feed, lateness=args.lateness)


def _load_stop_words(spark: SparkSession, args: Namespace) -> Sequence[str]:
    if args.stop_words:
        return tables.read_stop_words(spark, args.stop_words)
    return ENGLISH_STOP_WORDS


def _build_limits(args: Namespace) -> Limits:
    return Limits(args.time_limit, args.max_batches)


def _build_cluster_key(args: Namespace) -> ModelKey:
    return cluster_key(args.feature_bits, args.batch_size or CLUSTER_BATCH_SIZE)


def list_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current version of every model in a store."""
    models_df = ModelStore(spark, args.store).describe_current().orderBy(*KEY_COLUMNS)
    return models_df.select(
        *KEY_COLUMNS, "saved_at", "n_learned", "n_weights", "n_versions"
    )


def reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset models to an untrained version so the next training run starts from scratch."""
    ModelStore(spark, args.store).reset(args.target, args.feature_bits, args.batch_size)
    return list_models(spark, args)


def import_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import models into an empty store from a versions table and a weights table."""
    ModelStore(spark, args.store).fill_from(
        tables.ModelTables(spark, args.versions, args.weights)
    )
    return list_models(spark, args)


def _run_classifier_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> DataFrame:
    metrics_df = job(
        create_feed(spark, args),
        ModelStore(spark, args.store),
        args.output,
        _load_stop_words(spark, args),
        args.feature_bits,
        args.batch_size or CLASSIFIER_BATCH_SIZE,
        _build_limits(args),
    )
    return metrics_df.orderBy(F.desc("batch_no"), "classifier")


def train_classifiers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the three classifiers batch by batch, logging holdout metrics as CSV."""
    settings = {
        field.name: getattr(args, field.name) for field in fields(classifiers.Training)
    }
    job = partial(
        classifiers.train_classifiers, training=classifiers.Training(**settings)
    )
    return _run_classifier_job(job, spark, args)


def evaluate_classifiers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every batch with the frozen classifiers, logging metrics as CSV."""
    job = (
        classifiers.evaluate_by_class
        if args.by_class
        else classifiers.evaluate_classifiers
    )
    return _run_classifier_job(job, spark, args)


def train_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the clustering model batch by batch and show the centroid movement."""
    feed = create_feed(spark, args)
    store = ModelStore(spark, args.store)
    key = _build_cluster_key(args)
    options = {
        "state_dir": args.state,
        "k": args.clusters,
        "assignment_dir": args.assignments,
    }
    clusters.train_clusters(
        feed, store, _load_stop_words(spark, args), key, _build_limits(args), **options
    )
    return model_reports.compute_centre_movement(store, key).orderBy(
        F.desc("batch_no"), "cluster"
    )


def cluster_corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster a table of posts, continue training on a feed, and write all cluster assignments."""
    assignments_df = clusters.cluster_corpus_and_feed(
        args.clusters,
        tables.read_posts(spark, args.corpus),
        create_feed(spark, args),
        ModelStore(spark, args.store),
        args.output,
        _load_stop_words(spark, args),
        _build_cluster_key(args),
        _build_limits(args),
    )
    return (
        assignments_df.groupBy("cluster", "origin").count().orderBy("cluster", "origin")
    )


def evaluate_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the frozen clustering model against the labels and export points for plotting."""
    export = clusters.evaluate_clusters(
        create_feed(spark, args),
        ModelStore(spark, args.store),
        args.output,
        _load_stop_words(spark, args),
        _build_cluster_key(args),
        _build_limits(args),
        args.points_per_batch,
    )
    return export.accuracy().orderBy(F.desc("batch_no"))


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a feed's labelled records into a table and show rejected record counts."""
    feed = create_feed(spark, args)
    return records.ingest_feed(
        feed, args.name, args.output, args.time_limit
    ).fault_counts()


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write predictions and a cluster for every feed record and show rejected record counts."""
    table = records.score_feed(
        create_feed(spark, args),
        ModelStore(spark, args.store),
        args.output,
        _load_stop_words(spark, args),
        args.feature_bits,
        args.time_limit,
        args.batch_size or CLASSIFIER_BATCH_SIZE,
        args.cluster_batch_size,
    )
    return table.fault_counts()


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the selected classifiers' scores for every record and show rejected record counts."""
    feed = create_feed(spark, args)
    store = ModelStore(spark, args.store)
    stop_words = _load_stop_words(spark, args)
    table = records.classify_feed(
        feed, store, args.models, args.output, stop_words, args.time_limit
    )
    return table.fault_counts()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _host_and_port(text: str) -> tuple[str, int]:
    address = urlsplit(f"//{text}")
    if not address.hostname or not address.port:
        raise ArgumentTypeError(f"expected HOST:PORT, got {text!r}")
    return address.hostname, address.port


def _model_key(text: str) -> ModelKey:
    model, feature_bits, batch_size = text.split("-")
    return ModelKey(model, int(feature_bits), int(batch_size))


def _feed_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--socket", type=_host_and_port, metavar="HOST:PORT")
    source.add_argument(
        "--text-folder", help="folder that newline-delimited files land in"
    )
    source.add_argument(
        "--feed-table", help="Parquet table of line_id, received_at and payload"
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    parser.add_argument(
        "--files-per-read", type=int, help="most files to take in one read"
    )
    parser.add_argument("--time-limit", type=float, metavar="SECONDS")
    parser.add_argument(
        "--lateness",
        type=float,
        default=feeds.ALLOWED_LATENESS_SECONDS,
        metavar="SECONDS",
        help="how long a live feed's batches wait for late lines",
    )


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument("--holdout-share", type=float, default=HOLDOUT_SHARE)
    parser.add_argument("--nb-alpha", type=float, help="smoothing of naive Bayes")
    parser.add_argument("--sgd-alpha", type=float, help="L2 penalty of the linear SVM")
    parser.add_argument("--pa-c", type=float, help="largest passive-aggressive step")
    parser.add_argument(
        "--classes", type=int, nargs="+", help="labels to learn; at first 0 and 4"
    )
    parser.add_argument(
        "--shard-rows", type=int, default=SHARD_ROWS, help="posts learned in turn"
    )


def _cluster_count_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--clusters", type=int, default=N_CLUSTERS, help="how many to begin with"
    )


def _store_option(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="folder of the model store")


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the results and the progress"
    )


def _width_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feature-bits", type=int, default=FEATURE_BITS, help="hash width"
    )


def _tag_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size", type=int, help="the tag that models are filed under"
    )


def _stop_word_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words", help="Parquet table of words; default: built-in English"
    )


def _batch_job_options(parser: ArgumentParser) -> None:
    for add_options in (
        _feed_options,
        _store_option,
        _width_option,
        _tag_option,
        _stop_word_option,
    ):
        add_options(parser)
    parser.add_argument(
        "--max-batches", type=int, help="stop after this many new batches"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodmill", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command: Command, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    add_command(
        train_classifiers, _batch_job_options, _output_option, _training_options
    )
    evaluate_classifiers_parser = add_command(
        evaluate_classifiers, _batch_job_options, _output_option
    )
    evaluate_classifiers_parser.add_argument(
        "--by-class", action="store_true", help="for classes other than 0 and 4"
    )
    cluster_corpus_parser = add_command(
        cluster_corpus, _batch_job_options, _output_option, _cluster_count_option
    )
    cluster_corpus_parser.add_argument("corpus", help="Parquet table of stored posts")
    train_clusters_parser = add_command(
        train_clusters, _batch_job_options, _cluster_count_option
    )
    train_clusters_parser.add_argument(
        "--assignments", help="folder for every record's cluster"
    )
    train_clusters_parser.add_argument(
        "--state", help="folder for the progress; default: inside the store"
    )
    evaluate_clusters_parser = add_command(
        evaluate_clusters, _batch_job_options, _output_option
    )
    evaluate_clusters_parser.add_argument(
        "--points-per-batch", type=int, default=EXPORT_LIMIT
    )
    ingest_parser = add_command(ingest, _feed_options, _output_option)
    ingest_parser.add_argument(
        "--name", required=True, help="the feed's name in the table"
    )
    inference_options = _feed_options, _store_option, _output_option, _stop_word_option
    score_parser = add_command(score, *inference_options, _width_option, _tag_option)
    score_parser.add_argument(
        "--cluster-batch-size", type=int, default=CLUSTER_BATCH_SIZE
    )
    add_command(classify, *inference_options).add_argument(
        "--models",
        type=_model_key,
        nargs="+",
        required=True,
        metavar="MODEL-BITS-BATCHSIZE",
    )

    add_command(list_models, _store_option)
    reset_parser = add_command(reset, _store_option, _width_option, _tag_option)
    reset_parser.add_argument(
        "target", choices=RESET_TARGETS, help="'all' is the three classifiers"
    )
    import_parser = add_command(import_models, _store_option)
    import_parser.add_argument("versions")
    import_parser.add_argument("weights")

    query_parser = add_command(query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="folder with one NAME.parquet per table")
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.command(spark, args).show(args.show, truncate=60)
