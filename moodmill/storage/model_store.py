"""Model versioning: a read-only catalog over two tables, and a writable store for jobs."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from moodmill.models import CLASSIFIERS, KM, NB, PA, SGD, Model, ModelKey, Weights
from moodmill.settings import CLASSIFIER_BATCH_SIZE, CLUSTER_BATCH_SIZE, FEATURE_BITS
from moodmill.storage import folders
from moodmill.storage.tables import read_folders, read_published

logger = logging.getLogger(__name__)

KEY_COLUMNS = ("model", "feature_bits", "batch_size")

# One row per version. `run_id` and `batch_no` identify the streaming run and batch that saved it.
STORE_SCHEMA = """
    model_id long, model string, feature_bits int, batch_size long, saved_at timestamp,
    rows array<long>, intercepts array<double>, origins array<string>, classes array<int>,
    setting double, steps long, lineage long, run_id string, batch_no long, folder string,
    weights array<struct<slot: int, feature: int, weight: double>>
"""

IMPORTED = "imported"

# IDs are microsecond timestamps. Saves are partitioned by model keys, then by roughly one day, then
# by 100 seconds, so finding the latest only requires listing three small directories.
DIRECTORY_ID_SPANS = (10**11, 10**8, 1)

RESET_TARGETS = {
    "nb": (NB,),
    "sgd": (SGD,),
    "pa": (PA,),
    "all": CLASSIFIERS,
    "km": (KM,),
}


def version_history_window() -> WindowSpec:
    """Return a window over the versions of each model key, oldest first."""
    return Window.partitionBy(*KEY_COLUMNS).orderBy("saved_at", "model_id")


def n_learned() -> Column:
    """Return the number of posts a version was trained on; 0 means it is untrained."""
    return F.aggregate("rows", F.lit(0).cast("long"), lambda acc, x: acc + x)


def slot_row_count(slot: Column) -> Column:
    """Return the number of posts a version was trained on for one label or cluster."""
    return F.get("rows", slot)


def has_key(*keys: ModelKey) -> Column:
    """Return a predicate that matches versions with any of `keys`."""
    condition = F.lit(False)
    for key in keys:
        condition |= (
            (F.col("model") == key.model)
            & (F.col("feature_bits") == key.feature_bits)
            & (F.col("batch_size") == key.batch_size)
        )
    return condition


def key_of(version: Row) -> ModelKey:
    return ModelKey(version.model, version.feature_bits, version.batch_size)


class ModelCatalog(ABC):
    """Looks up and loads models. Subclasses provide the versions and weights tables."""

    @abstractmethod
    def versions(self) -> DataFrame:
        """Return a snapshot with one row per saved version."""

    @abstractmethod
    def weights(self) -> DataFrame:
        """Return a snapshot with one `weight` per `model_id`, `slot` and `feature`."""

    def current_versions(self) -> DataFrame:
        """Return the latest version of each key, with the key's version count in `n_versions`."""
        return (
            self.versions()
            .withColumn(
                "n_versions", F.row_number().over(version_history_window()).cast("long")
            )
            .withColumn("next_id", F.lead("model_id").over(version_history_window()))
            .filter(F.col("next_id").isNull())
            .drop("next_id")
        )

    def current_weights(self, key: ModelKey) -> DataFrame:
        """Return the weights of a key's current version, joined with that version's metadata."""
        version_df = self.current_versions().filter(has_key(key))
        return self.weights().join(F.broadcast(version_df), "model_id")

    def describe_current(self) -> DataFrame:
        """Return the current versions with `n_learned` and `n_weights` columns added."""
        weight_counts = self.weights().groupBy("model_id").count()
        return (
            self.current_versions()
            .join(weight_counts, "model_id", "left")
            .withColumns(
                {"n_learned": n_learned(), "n_weights": F.coalesce("count", F.lit(0))}
            )
            .drop("count")
        )

    def load(self, versions: Sequence[Row]) -> list[Model]:
        """Load the models for the given rows of `versions()`."""
        if not versions:
            return []
        keys = [key_of(version) for version in versions]
        id_filter = F.col("model_id").isin([version.model_id for version in versions])
        table = self._weights_of(versions).filter(id_filter).toArrow()
        return [
            _deserialize_model(key, version, table)
            for key, version in zip(keys, versions)
        ]

    def load_current(self, *keys: ModelKey) -> list[Model]:
        """Load the current model for each key, or an untrained model if none has been saved."""
        versions = self._recent_versions().filter(has_key(*keys))
        latest = F.max_by(F.struct("*"), F.struct("saved_at", "model_id")).alias(
            "latest"
        )
        current = (
            versions.groupBy(*KEY_COLUMNS).agg(latest).select("latest.*").collect()
        )
        models_by_key = {model.key: model for model in self.load(current)}
        return [models_by_key.get(key) or Model.blank(key) for key in keys]

    def load_for_scoring(self, *keys: ModelKey) -> list[Model]:
        """Load the current models and warn about untrained ones.

        An untrained model usually indicates a wrong store or setting.
        """
        models = self.load_current(*keys)
        for model in models:
            if not model.n_learned:
                logger.warning(
                    "%s has learned nothing and will treat all posts alike", model.key
                )
        return models

    def _recent_versions(self) -> DataFrame:
        """Return a subset of the versions that includes every current version."""
        return self.versions()

    def _weights_of(self, versions: Sequence[Row]) -> DataFrame:
        """Return a subset of the weights that includes all weights of `versions`."""
        return self.weights()


class ModelStore(ModelCatalog):
    """An append-only directory of model versions. Saving never modifies an existing version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._last_id: int | None = None
        self._last_saved_micros = 0

    def versions(self) -> DataFrame:
        return read_published(self.spark, self.root, STORE_SCHEMA).drop("weights")

    def weights(self) -> DataFrame:
        models_df = read_published(self.spark, self.root, STORE_SCHEMA)
        return models_df.select("model_id", F.inline("weights"))

    def fill_from(self, catalog: ModelCatalog) -> None:
        """Import all versions of `catalog` into this empty store, preserving IDs and save times."""
        if folders.visible_names(self.spark, self.root):
            raise ValueError(f"the store at {self.root} already holds models")
        # Each collected list holds one model's weights, so its size is bounded by the hash width.
        weights_by_model = (
            catalog.weights()
            .groupBy("model_id")
            .agg(F.collect_list(F.struct("slot", "feature", "weight")).alias("weights"))
        )
        versions = catalog.versions().withColumn("folder", F.lit(IMPORTED))
        writer = versions.join(weights_by_model, "model_id", "left").write
        folders.publish(self.spark, self.root, IMPORTED, writer.parquet)

    def save(
        self,
        models: Sequence[Model],
        batch_no: int | None = None,
        run_id: str | None = None,
    ) -> list[int]:
        """Atomically save `models` as the current versions and return their new IDs."""
        ids, saved_micros = self._next_versions(len(models))
        parent_dir, name = _get_save_location([model.key for model in models], ids[0])
        table = pa.Table.from_pylist(
            [
                {
                    "model_id": model_id,
                    "model": model.key.model,
                    "feature_bits": model.key.feature_bits,
                    "batch_size": model.key.batch_size,
                    "saved_at": pa.scalar(saved_micros, pa.timestamp("us", "UTC")),
                    "rows": model.rows,
                    "intercepts": model.intercepts,
                    "origins": model.origins,
                    "classes": model.classes,
                    "setting": model.setting,
                    "steps": model.steps,
                    "lineage": model.lineage if run_id else model_id,
                    "run_id": run_id,
                    "batch_no": batch_no,
                    "folder": f"{parent_dir}/{name}",
                }
                for model_id, model in zip(ids, models)
            ]
        ).append_column(
            "weights",
            pa.concat_arrays([_serialize_weights(model.weights) for model in models]),
        )
        models_df = self.spark.createDataFrame(table, STORE_SCHEMA).coalesce(1)
        folders.publish(
            self.spark, f"{self.root}/{parent_dir}", name, models_df.write.parquet
        )
        return ids

    def reset(
        self,
        target: str,
        feature_bits: int = FEATURE_BITS,
        batch_size: int | None = None,
    ) -> None:
        """Save untrained versions for one of `RESET_TARGETS`, so training restarts from scratch."""
        if target not in RESET_TARGETS:
            raise ValueError(
                f"unknown target {target!r}; choose from {', '.join(RESET_TARGETS)}"
            )
        batch_size = batch_size or (
            CLUSTER_BATCH_SIZE if target == "km" else CLASSIFIER_BATCH_SIZE
        )
        keys = [
            ModelKey(name, feature_bits, batch_size) for name in RESET_TARGETS[target]
        ]
        self.save([Model.blank(key) for key in keys])

    def last_batch(self, run_id: str) -> int:
        """Return the last batch number for which a streaming run saved models, or 0 if none."""

        def max_batch_no(versions: DataFrame) -> int | None:
            return (
                versions.filter(F.col("run_id") == run_id)
                .agg(F.max("batch_no"))
                .first()[0]
            )

        return (
            max_batch_no(self._recent_versions()) or max_batch_no(self.versions()) or 0
        )

    def _saves_below(self, folder: str, depth: int) -> Iterator[str]:
        """Yield the save paths under `folder`, newest first, listing directories lazily."""
        for name in reversed(folders.visible_names(self.spark, folder)):
            path = f"{folder}/{name}"
            yield from [path] if depth == 1 else self._saves_below(path, depth - 1)

    def _recent_versions(self) -> DataFrame:
        def find_latest_save(name: str) -> str | None:
            path = f"{self.root}/{name}"
            save_paths = self._saves_below(path, len(DIRECTORY_ID_SPANS))
            return path if name == IMPORTED else next(save_paths, None)

        paths = filter(
            None, map(find_latest_save, folders.visible_names(self.spark, self.root))
        )
        return read_folders(self.spark, list(paths), STORE_SCHEMA).drop("weights")

    def _weights_of(self, versions: Sequence[Row]) -> DataFrame:
        paths = sorted({f"{self.root}/{version.folder}" for version in versions})
        return read_folders(self.spark, paths, STORE_SCHEMA).select(
            "model_id", F.inline("weights")
        )

    def _next_versions(self, count: int) -> tuple[list[int], int]:
        """Allocate `count` new IDs and a save timestamp.

        Both come from the clock, to avoid collisions between jobs. They never fall below the values
        already stored, so the new versions become current.
        """
        if self._last_id is None:
            self._last_id = 0
            if folders.visible_names(self.spark, self.root):
                recent_df = self._recent_versions()
                max_df = recent_df.agg(
                    F.max("model_id"), F.max(F.unix_micros("saved_at"))
                )
                self._last_id, self._last_saved_micros = max_df.fillna(0).first()
        now_micros = time.time_ns() // 1000
        first_id = max(self._last_id + 1, now_micros)
        self._last_id = first_id + count - 1
        self._last_saved_micros = max(self._last_saved_micros, now_micros)
        return list(range(first_id, first_id + count)), self._last_saved_micros


def _get_save_location(keys: Sequence[ModelKey], first_id: int) -> tuple[str, str]:
    """Return a save's parent directory, relative to the store root, and its name."""
    *partition_dirs, name = (f"{first_id // span:019d}" for span in DIRECTORY_ID_SPANS)
    return (
        "/".join(["_".join(sorted({key.name for key in keys})), *partition_dirs]),
        name,
    )


def _serialize_weights(weights: Weights) -> pa.ListArray:
    """Serialize the non-zero weights as a single-row `weights` column."""
    slots, rows = np.nonzero(weights.values.T)
    entries = pa.StructArray.from_arrays(
        [slots, weights.features[rows], weights.values[rows, slots]],
        ["slot", "feature", "weight"],
    )
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _deserialize_model(key: ModelKey, version: Row, weights: pa.Table) -> Model:
    entries = weights.filter(weights["model_id"].to_numpy() == version.model_id)
    n_slots = len(version.intercepts if key.model in (SGD, PA) else version.rows)
    mask = entries["slot"].to_numpy()[:, None] == np.arange(n_slots)
    return Model(
        key,
        Weights.summed(
            entries["feature"].to_numpy(), entries["weight"].to_numpy()[:, None] * mask
        ),
        rows=tuple(version.rows),
        intercepts=tuple(version.intercepts),
        origins=tuple(version.origins),
        classes=tuple(version.classes),
        setting=version.setting,
        steps=version.steps,
        lineage=version.lineage,
    )
