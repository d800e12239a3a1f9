"""Parse raw CSV logs from previous runs into typed tables, learning curves and rankings.

`lines` has the columns `file_id`, `line_no` and `csv_line`. Redelivered lines are deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions import metrics
from moodmill.operators.ranking import (
    unpartitioned_window,
    preceding_rows_window,
    window_sum,
)
from moodmill.sources.logs import EVALUATION_LOG, Layout
from moodmill.storage.reuse import checkpoint
from moodmill.storage.tables import MergedTable, get_latest_per_key, read_published

# Maximum difference between a logged metric and the value recomputed from its confusion counts.
METRIC_TOLERANCE = 1e-9

SETTING = ("classifier", "features", "batch_size")
RESULT_SCHEMA = """
    classifier string, features int, batch_size long, batch_no long, file_id long, line_no long,
    accuracy double, cm00 long, cm04 long, cm40 long, cm44 long
"""

# Partition curves into pages of 2**PAGE_BITS line numbers to spread large files across tasks.
PAGE_BITS = 12
CURVE = ("file_id", "classifier")
PAGE = (*CURVE, "page")

SMOOTHED_LINES = 5
GRID_CELLS_PER_UNIT = 16


def parse_valid_entries(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return `file_id`, `line_no` and the typed fields of every distinct valid line."""
    return lines.distinct().select(
        "file_id", "line_no", F.inline(layout.parse(F.col("csv_line")))
    )


def import_lines(
    lines: DataFrame, layout: Layout, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write a typed table and a quarantine table to a new folder, then read both back.

    Invalid lines other than headers are quarantined. Each line is parsed once.
    """
    line, entry = F.col("csv_line"), F.col("entry")
    target_table = F.when(entry.isNotNull(), "typed").when(
        layout.is_header(line), "headers"
    )
    classified = (
        lines.distinct()
        .withColumn("entry", F.explode_outer(layout.parse(line)))
        .select(
            "file_id",
            "line_no",
            "entry.*",
            F.when(entry.isNull(), line).alias("csv_line"),
            target_table.otherwise("quarantine").alias("table"),
        )
    )
    classified.write.partitionBy("table").parquet(folder)
    typed_schema = classified.drop("csv_line", "table").schema
    return (
        read_published(lines.sparkSession, f"{folder}/table=typed", typed_schema),
        read_published(lines.sparkSession, f"{folder}/table=quarantine", lines.schema),
    )


def is_consistent() -> Column:
    """Check that an evaluation entry's metrics match those recomputed from its confusion counts."""
    metric_checks = [
        F.coalesce(
            F.abs(F.col(name) - value) <= METRIC_TOLERANCE,
            F.col(name).eqNullSafe(value),
        )
        for name, value in metrics.class_metrics().items()
    ]
    return F.least(*metric_checks)


def parse_consistent_evaluations(lines: DataFrame) -> DataFrame:
    """Parse evaluation log lines, keeping only valid entries with consistent metrics."""
    return parse_valid_entries(lines, EVALUATION_LOG).filter(is_consistent())


class EvaluationResults:
    """A table of the latest logged result for each classifier setting and batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergedTable(spark, folder, RESULT_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, load_id: str, lines: DataFrame) -> None:
        """Upsert results from evaluation log lines. Loads are idempotent and order-independent."""

        def upsert(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(
                parse_consistent_evaluations(lines).select(*existing.columns)
            )
            return get_latest_per_key(
                combined, [*SETTING, "batch_no"], ["file_id", "line_no"]
            )

        self._table.merge(load_id, upsert)


def rank_settings(evaluations: DataFrame) -> DataFrame:
    """Aggregate entries by classifier setting and rank the settings by pooled accuracy."""
    confusion_sums = [F.sum(name).alias(name) for name in metrics.CONFUSION_COLUMNS]
    return (
        evaluations.groupBy(*SETTING)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("file_id").alias("n_files"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
            *confusion_sums,
        )
        .select(
            *SETTING,
            "n_lines",
            "n_files",
            metrics.n_scored().alias("n_rows"),
            metrics.accuracy().alias("pooled_accuracy"),
            "min_accuracy",
            "max_accuracy",
            metrics.f1(0).alias("f1_0"),
            metrics.f1(4).alias("f1_4"),
        )
        .withColumn(
            "place",
            F.rank().over(unpartitioned_window(F.round("pooled_accuracy", 9).desc())),
        )
    )


def build_learning_curves(entries: DataFrame) -> DataFrame:
    """Concatenate the runs in each training log into one learning curve per file and classifier.

    The batch counter resets on every run while the model keeps training, so `run_no` increments
    whenever `batch_no` does not increase. Running aggregates are first computed within each page
    of lines, then combined with offsets from a window over one summary row per page.
    """
    running_totals = checkpoint(_compute_page_running_totals(entries))
    recent_accuracies = F.slice(
        F.reverse(F.concat("earlier_tail", "tail")), 1, SMOOTHED_LINES
    )
    return (
        running_totals.join(_compute_page_offsets(running_totals), list(PAGE))
        .withColumn("recent", recent_accuracies)
        .selectExpr(
            "file_id",
            "line_no",
            "classifier",
            "int(first_run + restarts) AS run_no",
            "batch_no",
            "earlier_steps + steps AS step",
            "earlier_rows + rows AS nominal_rows",
            "accuracy",
            "aggregate(recent, 0D, (total, x) -> total + x) / size(recent) AS smooth_accuracy",
            "greatest(earlier_best, best) AS best_accuracy",
        )
    )


def _compute_page_running_totals(entries: DataFrame) -> DataFrame:
    """Compute running aggregates within each page. `tail` holds the most recent accuracies."""
    page_window = Window.partitionBy(*PAGE).orderBy("line_no")
    smoothing_window = page_window.rowsBetween(1 - SMOOTHED_LINES, 0)
    return (
        entries.withColumn("page", F.shiftright("line_no", PAGE_BITS))
        .withColumn(
            "restarted", F.col("batch_no") <= F.lag("batch_no").over(page_window)
        )
        .select(
            *PAGE,
            "line_no",
            "batch_no",
            "accuracy",
            F.count("*").over(page_window).alias("steps"),
            F.count_if("restarted").over(page_window).alias("restarts"),
            F.sum("batch_size").over(page_window).alias("rows"),
            F.max("accuracy").over(page_window).alias("best"),
            F.collect_list("accuracy").over(smoothing_window).alias("tail"),
        )
    )


def _compute_page_offsets(running_totals: DataFrame) -> DataFrame:
    """Return each page's starting run number and the aggregates over all prior pages."""
    curve_window = Window.partitionBy(*CURVE).orderBy("page")
    prior_window = preceding_rows_window(CURVE, "page")
    is_new_run = F.coalesce(
        F.col("first_batch") <= F.lag("batch_no").over(curve_window), F.lit(True)
    )
    prior_tails = F.collect_list("tail").over(
        curve_window.rowsBetween(1 - SMOOTHED_LINES, -1)
    )
    page_state = F.struct("batch_no", "steps", "restarts", "rows", "best", "tail")
    return (
        running_totals.groupBy(*PAGE)
        .agg(
            F.min_by("batch_no", "line_no").alias("first_batch"),
            F.max_by(page_state, "line_no").alias("end"),
        )
        .select(*PAGE, "first_batch", "end.*")
        .withColumn("opened", is_new_run.cast("long"))
        .select(
            *PAGE,
            (
                F.col("opened") + window_sum(F.expr("opened + restarts"), prior_window)
            ).alias("first_run"),
            window_sum("steps", prior_window).alias("earlier_steps"),
            window_sum("rows", prior_window).alias("earlier_rows"),
            F.max("best").over(prior_window).alias("earlier_best"),
            F.flatten(prior_tails).alias("earlier_tail"),
        )
    )


def compute_point_density(points: DataFrame) -> DataFrame:
    """Count exported points in a grid over the first two PCA axes, which differ per batch."""
    return points.groupBy(
        "file_id",
        "batch_no",
        F.floor(F.col("pca1") * GRID_CELLS_PER_UNIT).alias("cell_x"),
        F.floor(F.col("pca2") * GRID_CELLS_PER_UNIT).alias("cell_y"),
    ).agg(
        F.expr("count(*) AS n_points"),
        F.expr("count_if(cluster = 1) AS n_cluster_1"),
        F.expr("count_if(label = 1) AS n_label_1"),
        F.expr("count_if(cluster = label) AS n_matching"),
        F.expr("min(pca3) AS min_pca3"),
        F.expr("max(pca3) AS max_pca3"),
    )
