from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import StorageLevel

from moodmill.models import NB, PA, Model, ModelKey, classifier_keys, cluster_key
from moodmill.plans.inputs import Inputs
from moodmill.storage import folders, model_store
from moodmill.storage.background import background_writer
from moodmill.storage.model_store import ModelStore
from moodmill.storage.reuse import cached
from moodmill.storage.staging import workspace
from moodmill.storage.tables import MergedTable
from tests.helpers import (
    weights_to_dict,
    session_settings,
    collect_sorted_tuples,
    make_weights,
)

CLUSTER_MODEL = Model(
    cluster_key(),
    make_weights({3: 0.1, 9: 1 / 3}, {9: 2.0}),
    (5, 2**40),
    origins=("1", "7"),
)


def test_all_model_versions_round_trip(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    three_slot_weights = make_weights({3: 0.1}, {}, {9: 2.0})
    saved = [
        CLUSTER_MODEL,
        replace(CLUSTER_MODEL, weights=three_slot_weights, rows=(1, 0, 2)),
        Model(
            ModelKey(PA),
            three_slot_weights,
            (1, 2, 3),
            (0.5, 0.0, -1.0),
            classes=(-1, 0, 7),
            setting=0.1,
            steps=4,
        ),
        Model.blank(CLUSTER_MODEL.key),
    ]
    for batch_no, model in enumerate(saved, 1):
        store.save([model], batch_no, "run")

    reopened = ModelStore(spark, str(tmp_path))
    loaded = reopened.load(reopened.versions().orderBy("model_id").collect())
    for actual, model in zip(loaded, saved, strict=True):
        assert replace(actual, weights=None) == replace(model, weights=None)
        assert all(
            weights_to_dict(actual.weights, slot)
            == weights_to_dict(model.weights, slot)
            for slot in (0, 1)
        )
    assert reopened.load_current(CLUSTER_MODEL.key)[0].n_learned == 0
    assert (reopened.last_batch("run"), reopened.last_batch("other")) == (4, 0)


def test_load_current_does_not_scan_older_versions(spark, tmp_path, monkeypatch):
    (latest_id,) = ModelStore(spark, str(tmp_path)).save([CLUSTER_MODEL], 1_001, "run")
    for seconds_ago in range(1, 1_001):
        old_version_dir = tmp_path.joinpath(
            *model_store._get_save_location(
                [CLUSTER_MODEL.key], latest_id - seconds_ago * 10**6
            )
        )
        old_version_dir.mkdir(parents=True)
        # Write invalid Parquet so that any attempt to read this version fails.
        (old_version_dir / "part-0.parquet").write_text("made up")

    listed, list_folder = [], folders.visible_names
    monkeypatch.setattr(
        folders,
        "visible_names",
        lambda *a: listed.extend(list_folder(*a)) or list_folder(*a),
    )
    store = ModelStore(spark, str(tmp_path))
    assert (
        store.load_current(CLUSTER_MODEL.key)[0].rows == CLUSTER_MODEL.rows
        and len(listed) < 120
    )
    assert (
        store.last_batch("run") == 1_001 and store.save([CLUSTER_MODEL])[0] > latest_id
    )


def test_uncommitted_save_is_not_loaded(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path))
    publish = folders.publish
    store.save([CLUSTER_MODEL])

    def crash_after_writing(session, folder, name, write):
        def write_then_fail(path):
            write(path)
            raise OSError("lost the connection")

        publish(session, folder, name, write_then_fail)

    monkeypatch.setattr(folders, "publish", crash_after_writing)
    with pytest.raises(OSError):
        store.reset("km")
    assert store.load_current(CLUSTER_MODEL.key)[0].rows == CLUSTER_MODEL.rows


def test_reset_supersedes_future_dated_version_and_preserves_other_models(
    spark, handmade_dir
):
    store = Inputs(spark, handmade_dir).filled_store()
    other_keys = [
        *classifier_keys()[1:],
        ModelKey(NB, 4, 500),
        ModelKey(PA, 6),
        cluster_key(),
    ]
    before = [model.rows for model in store.load_current(*other_keys)]
    store.reset("nb")
    store.reset("nb")
    assert [model.rows for model in store.load_current(ModelKey(NB), *other_keys)] == [
        (0, 0),
        *before,
    ]


def test_invalid_operations_leave_store_unchanged(spark, handmade_dir):
    inputs = Inputs(spark, handmade_dir)
    store = inputs.filled_store()
    with pytest.raises(ValueError, match="unknown target"):
        store.reset("everything")
    with pytest.raises(ValueError, match="already holds"):
        store.fill_from(inputs.catalog)
    assert store.versions().count() == inputs.catalog.versions().count()


def test_merge_is_idempotent_per_load_id(spark, tmp_path):
    table = MergedTable(spark, f"{tmp_path}/table", "id long")
    applied = [
        table.merge(load_id, lambda df: df.union(spark.range(2))) for load_id in "aba"
    ]
    assert applied == [True, True, False]
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (1,), (1,)]


def test_merge_expires_only_old_snapshots_from_current_run(spark, tmp_path):
    for load_ids in ("a", "bcde"):
        table = MergedTable(spark, str(tmp_path), "id long")
        for load_id in load_ids:
            table.merge(load_id, lambda df: df.union(spark.range(1)))
    assert [path.name[-1] for path in sorted(tmp_path.iterdir())] == ["a", "d", "e"]
    assert table.read().count() == 5


def test_workspace_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with workspace(spark, "test") as staging:
        file = Path(
            urlsplit(staging.store(spark.range(3), "numbers").inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get(folders.CHECKPOINT_SETTING)
        )
    assert not file.parent.parent.exists()


def test_scratch_path_uses_session_checkpoint_config(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {folders.CHECKPOINT_SETTING: str(tmp_path)}):
            assert folders.new_scratch_path(spark, "x").startswith(f"file:{tmp_path}/")
    assert spark.conf.get(folders.CHECKPOINT_SETTING) in folders.new_scratch_path(
        spark, "x"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=folders.CHECKPOINT_SETTING):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_cache_unpersists_only_on_outer_exit(spark):
    with cached(spark.range(123)) as outer_df:
        with cached(spark.range(123)):
            pass
        assert outer_df.storageLevel != StorageLevel.NONE
    assert outer_df.storageLevel == StorageLevel.NONE


def test_background_writer_stops_after_first_failure(spark):
    written = []
    with pytest.raises(ZeroDivisionError), background_writer(spark) as submit:
        for n in (1, 2, 0, 4):
            submit(lambda divisor: written.append(4 // divisor), n)
    assert written == [4, 2]
