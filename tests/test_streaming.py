"""Test streaming restarts, crashes, replays, late data and live feeds with synthetic posts."""

import os
import random
import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from moodmill.models import PA, Model, ModelKey
from moodmill.plans import sql
from moodmill.sources import feeds
from moodmill.storage.model_store import ModelStore
from moodmill.streaming import classifiers, records
from tests import odd_tables
from tests.helpers import collect_sorted_tuples
from tests.odd_tables import at, make_envelope


class LandingDirectory:
    """A streaming source directory that receives Parquet files atomically."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.n_files = 0
        folder.mkdir()

    def deliver(self, rows, schema=odd_tables.FEED_SCHEMA):
        self.n_files += 1
        staging_path = odd_tables.write_table(self.folder / "_arriving", schema, rows)
        os.rename(staging_path, self.folder / f"{self.n_files}.parquet")

    def feed(self, live=False):
        return feeds.table_feed(self.spark, str(self.folder), live, files_per_read=1)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "landing")


@pytest.fixture
def three_seconds(landing):
    """Write three batches across two files, with lines from every batch in the second file."""
    rng = random.Random(7)
    lines = [
        (n, at(2 * (n % 3)), make_envelope(odd_tables.records(rng, 60)))
        for n in range(18)
    ]
    landing.deliver(lines[1:3])
    landing.deliver(lines[:1] + lines[3:])
    return landing


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that patches a method to fail once, on call number `fail_on`.

    The failure is raised after the original method runs, or before it if `after` is false.
    """

    def inject_failure(target, method_name, fail_on=1, after=True):
        original, calls = getattr(target, method_name), []

        def wrapper(*args, **kwargs):
            calls.append(args)
            result = (
                original(*args, **kwargs) if after or len(calls) != fail_on else None
            )
            if len(calls) == fail_on:
                raise OSError("simulated crash")
            return result

        monkeypatch.setattr(target, method_name, wrapper)
        return pytest.raises(Exception, match="simulated crash")

    return inject_failure


def make_line_row(line_id, second, text="good day"):
    return line_id, at(second), make_envelope([(4, text)])


def test_classification_pins_model_versions_across_restarts(spark, landing, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/store")
    key = ModelKey(PA, 10, 500)
    for line_id, intercept in enumerate((1.0, -1.0)):
        store.save([replace(Model.blank(key), intercepts=(intercept,))])
        landing.deliver([make_line_row(line_id, 0)])
        table = records.classify_feed(
            landing.feed(), store, [key], f"{tmp_path}/table", ()
        )
    assert collect_sorted_tuples(table.read().select("line_id", "verdicts.margin")) == [
        (0, [1.0]),
        (1, [1.0]),
    ]


def test_holdout_does_not_leak_into_training_before_scoring(spark, landing, tmp_path):
    # Each post has a unique term, so above-chance accuracy would indicate data leakage.
    rng = random.Random(2)
    landing.deliver(
        [
            (
                1,
                at(0),
                make_envelope([(rng.choice((0, 4)), f"w{n}") for n in range(2000)]),
            )
        ]
    )
    store = ModelStore(spark, f"{tmp_path}/store")
    metrics_df = classifiers.train_classifiers(
        landing.feed(), store, f"{tmp_path}/log", ()
    )
    assert [row.accuracy for row in metrics_df.collect()] == approx([0.5] * 3, abs=0.1)


def test_ingest_deduplicates_redelivered_lines(landing, tmp_path):
    landing.deliver([make_line_row(1, 0), make_line_row(1, 0), (2, at(0), "cut {")])
    records.ingest_feed(landing.feed(), "train", f"{tmp_path}/table")
    landing.deliver(
        [
            make_line_row(1, 0),
            (2, at(0), "cut {"),
            make_line_row(3, 0),
            make_line_row(4, 0, None),
        ]
    )
    table = records.ingest_feed(landing.feed(), "train", f"{tmp_path}/table")
    assert collect_sorted_tuples(table.read(), "line_id") == [(1,), (3,)]
    quarantined = collect_sorted_tuples(
        table.quarantine(), "line_id", "fault", "raw_line"
    )
    assert quarantined == [(2, "bad_line", "cut {"), (4, "no_text", None)]
