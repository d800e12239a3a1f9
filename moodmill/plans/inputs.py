"""Input table readers and the preprocessing steps shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.labels import is_labelled
from moodmill.models import CLASSIFIERS, Model, ModelKey, cluster_key
from moodmill.operators import features
from moodmill.sources import feeds, tables
from moodmill.storage.folders import new_scratch_path
from moodmill.storage.model_store import ModelStore

# Posts, feeds and metric logs each have a train and a test split.
TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Inputs:
    """Access to a data directory with one `<name>.parquet` file or directory per table."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        return tables.read_stop_words(self.spark, self.path("stop_words"))

    def stored_posts(self, split: str) -> DataFrame:
        """Read posts without repartitioning, for queries that do not analyse their text."""
        return tables.read_posts(self.spark, self.path(f"{split}_tweets"))

    def posts(self, split: str) -> DataFrame:
        """Read posts with enough partitions to parallelise text processing across all cores."""
        return tables.spread(
            self.stored_posts(split), self.path(f"{split}_tweets"), "row_id"
        )

    def labelled_posts(self, split: str) -> DataFrame:
        return self.posts(split).filter(is_labelled())

    def post_stream(self, split: str) -> DataFrame:
        return tables.stream_posts(self.spark, self.path(f"{split}_tweets"))

    def vectors(self, split: str) -> DataFrame:
        return features.vectorize(self.posts(split), self.stop_words)

    def labelled_vectors(self, split: str) -> DataFrame:
        return features.vectorize(self.labelled_posts(split), self.stop_words)

    def feed(self, split: str) -> feeds.Feed:
        return feeds.table_feed(self.spark, self.path(f"{split}_feed"))

    def feed_lines(self, split: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.path(f"{split}_feed"))

    def log_lines(self, kind: str) -> DataFrame:
        return tables.read_log_lines(self.spark, self.path(f"{kind}_log"))

    @cached_property
    def catalog(self) -> tables.ModelTables:
        return tables.ModelTables(
            self.spark, self.path("model_versions"), self.path("model_weights")
        )

    def classifiers(self, *names: str) -> list[Model]:
        """Load the current classifiers for the default settings; all three if none are named."""
        return self.catalog.load_current(*map(ModelKey, names or CLASSIFIERS))

    def clusters(self) -> Model:
        """Load the current cluster model for the default settings."""
        return self.catalog.load_current(cluster_key())[0]

    def new_folder(self, purpose: str) -> str:
        """Return a new scratch path for query output, outside `data_dir`."""
        return new_scratch_path(self.spark, purpose)

    def empty_store(self) -> ModelStore:
        return ModelStore(self.spark, self.new_folder("models"))

    def filled_store(self) -> ModelStore:
        """Create a writable copy of the stored models."""
        store = self.empty_store()
        store.fill_from(self.catalog)
        return store
