"""Parquet tables with idempotent writes: each load is applied exactly once, even if retried."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.storage import folders


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame. Using Arrow avoids a Python task on each use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under `paths`; the result is empty if there are none."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_published(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all data published to `folder`; the result is empty if it does not exist yet."""
    return read_folders(
        spark, [folder] if folders.exists(spark, folder) else [], schema
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*")


class LoadFolder:
    """A directory of sequentially numbered loads that supports one writer at a time.

    `names` lists the loads, oldest first. The directory is listed only on initialization, so the
    cost of adding a load does not grow with the number of existing loads.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.names = folders.visible_names(spark, root)
        self._load_ids = {name.partition("-")[2] for name in self.names}
        self._made: dict[str, folders.NewFolder] = {}

    def add(self, load_id: str, write_fn: Callable[[str], None]) -> bool:
        """Publish a load using `write_fn` unless it already exists. Return whether it was new."""
        if load_id in self._load_ids:
            return False
        last_seq_no = int(self.names[-1].partition("-")[0]) if self.names else 0
        name = f"{last_seq_no + 1:09d}-{load_id}"
        self._made[name] = folders.publish_atomically(
            self.spark, self.root, name, write_fn
        )
        self.names.append(name)
        self._load_ids.add(load_id)
        return True

    def discard_own(self, name: str, subpath: str = "") -> None:
        """Delete a load, or a `subpath` within it, only if this instance added the load."""
        if name in self._made:
            self._made.pop(name).discard(subpath)

    def read(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        return read_folders(
            self.spark, [f"{self.root}/{name}" for name in names], schema
        )

    def read_last(self, schema: StructType | str) -> DataFrame:
        return self.read(self.names[-1:], schema)


class MergedTable:
    """An aggregate table that is maintained by upserting each load.

    Each load writes a new snapshot. A run retains the last two snapshots it wrote.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str
    ) -> None:
        self._snapshots = LoadFolder(spark, root)
        self._schema = schema

    def read(self) -> DataFrame:
        return self._snapshots.read_last(self._schema)

    def merge(self, load_id: str, upsert: Callable[[DataFrame], DataFrame]) -> bool:
        """Write `upsert(current)` as the next snapshot if the load is new. Return True if so."""
        is_new = self._snapshots.add(
            load_id, lambda path: upsert(self.read()).write.parquet(path)
        )
        for expired_snapshot in self._snapshots.names[-3:-2]:
            self._snapshots.discard_own(expired_snapshot)
        return is_new
