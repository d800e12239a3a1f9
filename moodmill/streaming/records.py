"""Streaming jobs that write a feed's records to a table without waiting for batches to fill."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions.labels import has_text, predicted_label
from moodmill.models import CLASSIFIERS, Model, ModelKey, classifier_keys, cluster_key
from moodmill.operators import features, scoring
from moodmill.settings import CLASSIFIER_BATCH_SIZE, CLUSTER_BATCH_SIZE, FEATURE_BITS
from moodmill.sources import feeds
from moodmill.storage import folders
from moodmill.storage.model_store import ModelCatalog, has_key
from moodmill.storage.tables import LoadFolder, read_folders
from moodmill.streaming import runner

INGESTED_SCHEMA = """
    feed string, line_id long, pos int, batch_start timestamp, label int, text string
"""
SCORED_SCHEMA = """
    line_id long, pos int, received_at timestamp, label int,
    nb_prediction int, sgd_prediction int, pa_prediction int, cluster int
"""
CLASSIFIED_SCHEMA = """
    line_id long, pos int, received_at timestamp, label int,
    verdicts array<struct<
        classifier: string, model_id: long, feature_bits: int, batch_size: long, n_trained: long,
        scores: array<double>, margin: double, prediction: int
    >>
"""
QUARANTINE_SCHEMA = """
    feed string, line_id long, pos int, received_at timestamp, fault string,
    label int, text string, raw_line string
"""

# Transforms decoded records into output rows, with an `accepted` column flagging the valid ones.
Converter = Callable[[DataFrame], DataFrame]


class RecordTable:
    """An append-only table of records, with a quarantine for rejected lines and records.

    A load's accepted and rejected partitions are published atomically. Each feed name has its own
    load directory, so jobs with different feed names can write to the table concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema

    def read(self) -> DataFrame:
        return self._read_part("accepted=true", self._schema)

    def quarantine(self) -> DataFrame:
        return self._read_part("accepted=false", QUARANTINE_SCHEMA)

    def fault_counts(self) -> DataFrame:
        return self.quarantine().groupBy("fault").count()

    def follow(
        self,
        feed: feeds.Feed,
        feed_name: str,
        convert: Converter,
        time_limit: float | None,
    ) -> None:
        """Append the records of `feed` under `feed_name`, deduplicating redelivered lines."""
        loads = LoadFolder(self._spark, f"{self._root}/{feed_name}")
        line_index = _LineIdRangeIndex(loads)

        def append_batch(lines: DataFrame, load_id: str) -> None:
            def write(path: str) -> None:
                decoded = feeds.decode(line_index.new_among(lines))
                output_df = convert(decoded).withColumn("feed", F.lit(feed_name))
                output_df.write.partitionBy("accepted").parquet(path)

            loads.add(load_id, write)

        checkpoint_dir = runner.checkpoint_folder(runner.state_folder(loads.root), feed)
        runner.run_stream(
            feed.lines, append_batch, checkpoint_dir, feed.live, time_limit
        )

    def _read_part(self, partition: str, schema: str) -> DataFrame:
        paths = folders.glob_paths(self._spark, f"{self._root}/*/[0-9]*/{partition}")
        return read_folders(self._spark, paths, schema)


class _LineIdRangeIndex:
    """Tracks each load's min and max line ID, so deduplication scans only overlapping loads."""

    def __init__(self, loads: LoadFolder) -> None:
        self._loads = loads
        self._n_measured = 0
        self._ranges: list[Row] = []

    def _measure_new_loads(self) -> None:
        if new_loads := self._loads.names[self._n_measured :]:
            load_name = F.element_at(F.split("_metadata.file_path", "/"), -3).alias(
                "load"
            )
            bounds = F.min("line_id").alias("lowest"), F.max("line_id").alias("highest")
            line_ids = self._loads.read(new_loads, "line_id long")
            self._ranges += line_ids.groupBy(load_name).agg(*bounds).collect()
            self._n_measured += len(new_loads)

    def new_among(self, lines: DataFrame) -> DataFrame:
        """Deduplicate `lines` by ID and drop those that are already loaded.

        The duplicate check shuffles only IDs; full rows are shuffled only if it finds duplicates.
        """
        self._measure_new_loads()
        if "line_id" not in lines.columns:
            return runner.with_line_ids(
                lines, max((r.highest for r in self._ranges), default=0)
            )
        min_id, max_id, has_duplicates = lines.selectExpr(
            "min(line_id)", "max(line_id)", "count(DISTINCT line_id) < count(*)"
        ).first()
        if has_duplicates:
            lines = lines.dropDuplicates(["line_id"])
        if min_id is None:
            return lines
        overlapping = [
            r.load for r in self._ranges if r.lowest <= max_id and min_id <= r.highest
        ]
        if not overlapping:
            return lines
        existing_ids = self._loads.read(overlapping, "line_id long, pos int").filter(
            F.col("line_id").between(min_id, max_id) & (F.col("pos") <= 0)
        )
        return lines.join(existing_ids, "line_id", "left_anti")


def ingest_feed(
    feed: feeds.Feed, feed_name: str, table_dir: str, time_limit: float | None = None
) -> RecordTable:
    """Ingest a feed's labelled records under `feed_name`, so downstream jobs can replay them."""

    def validate(decoded: DataFrame) -> DataFrame:
        return decoded.select(
            "*", feeds.batch_start(), F.col("fault").isNull().alias("accepted")
        )

    table = RecordTable(feed.spark, table_dir, INGESTED_SCHEMA)
    table.follow(feed, feed_name, validate, time_limit)
    return table


def score_feed(
    feed: feeds.Feed,
    catalog: ModelCatalog,
    table_dir: str,
    stop_words: Collection[str],
    feature_bits: int = FEATURE_BITS,
    time_limit: float | None = None,
    batch_size: int = CLASSIFIER_BATCH_SIZE,
    cluster_batch_size: int = CLUSTER_BATCH_SIZE,
) -> RecordTable:
    """Write three predictions and a cluster for every record with text, labelled or not."""
    *classifiers, cluster_model = catalog.load_for_scoring(
        *classifier_keys(feature_bits, batch_size),
        cluster_key(feature_bits, cluster_batch_size),
    )
    predictions = [
        predicted_label(F.col(c)).alias(f"{c.lower()}_prediction") for c in CLASSIFIERS
    ]

    def score(decoded: DataFrame) -> DataFrame:
        # Score rejected rows as empty text and separate them on write, to decode lines only once.
        posts = feeds.records_to_posts(decoded).withColumn("accepted", has_text())
        vectors = features.vectorize(posts.fillna("", "text"), stop_words, feature_bits)
        margins = scoring.with_margins(vectors, classifiers)
        record_cols = [
            "line_id",
            "pos",
            "received_at",
            "label",
            "accepted",
            "fault",
            "raw_line",
        ]
        clustered_df = scoring.assign_clusters(margins, cluster_model.weights)
        return clustered_df.select(*record_cols, *predictions, "cluster")

    table = RecordTable(feed.spark, table_dir, SCORED_SCHEMA)
    table.follow(feed, "scored", score, time_limit)
    return table


def _get_pinned_models(
    catalog: ModelCatalog, keys: Sequence[ModelKey], table_dir: str
) -> list[tuple[int | None, Model]]:
    """Return each key's ID and model, pinned to the version current on the job's first run.

    A key with no pinned version gets an ID of None and an untrained model.
    """
    current_df = catalog.current_versions().filter(has_key(*keys)).drop("n_versions")
    spark = current_df.sparkSession
    state_dir = runner.state_folder(table_dir)
    path = folders.publish(spark, state_dir, "models", current_df.write.parquet)
    versions = read_folders(spark, [path], current_df.schema).collect()
    pinned = {
        model.key: (v.model_id, model)
        for v, model in zip(versions, catalog.load(versions))
    }
    if not pinned.keys() <= set(keys):
        raise ValueError(f"{table_dir} was begun with other models")
    return [pinned.get(key, (None, Model.blank(key))) for key in keys]


def classify_feed(
    feed: feeds.Feed,
    catalog: ModelCatalog,
    keys: Sequence[ModelKey],
    table_dir: str,
    stop_words: Collection[str],
    time_limit: float | None = None,
) -> RecordTable:
    """Classify every record with text, using classifiers with any hash widths and classes.

    Results are written to `verdicts` in the order of `keys`, each with its `scores` in class order.
    A restarted job keeps the model versions it started with, even if newer ones have been saved.
    """
    models = _get_pinned_models(catalog, keys, table_dir)

    def add_model_metadata(
        result_col: str, model_id: int | None, model: Model
    ) -> Column:
        return F.struct(
            F.lit(model.key.model).alias("classifier"),
            F.lit(model_id).cast("long").alias("model_id"),
            F.lit(model.key.feature_bits).alias("feature_bits"),
            F.lit(model.key.batch_size).cast("long").alias("batch_size"),
            F.lit(model.n_learned).cast("long").alias("n_trained"),
            f"{result_col}.*",
        )

    def classify(decoded: DataFrame) -> DataFrame:
        posts = feeds.records_to_posts(decoded).withColumn("accepted", has_text())
        df = features.with_terms(posts.fillna("", "text"), stop_words)
        result_cols = []
        for i, (model_id, model) in enumerate(models):
            vectors = features.with_vector(df, model.key.feature_bits)
            df = scoring.with_classification(vectors, model, f"verdict_{i}").drop(
                "vector"
            )
            result_cols.append(add_model_metadata(f"verdict_{i}", model_id, model))
        record_cols = [
            "line_id",
            "pos",
            "received_at",
            "label",
            "accepted",
            "fault",
            "raw_line",
        ]
        array_type = StructType.fromDDL(CLASSIFIED_SCHEMA)["verdicts"].dataType
        return df.select(
            *record_cols, F.array(*result_cols).cast(array_type).alias("verdicts")
        )

    table = RecordTable(feed.spark, table_dir, CLASSIFIED_SCHEMA)
    table.follow(feed, "classified", classify, time_limit)
    return table
