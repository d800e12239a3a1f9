import random

import pytest

from moodmill import cli
from moodmill.models import classifier_keys
from moodmill.storage.model_store import ModelStore
from tests import odd_tables


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows."""

    def run_command(command):
        cli.main(command.split())
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = (
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines
        )
        return [dict(zip(header, row)) for row in rows]

    return run_command


@pytest.fixture
def job_options(tmp_path):
    """Write a text feed of 200 synthetic posts and one malformed line.

    Return CLI options for that feed, a model store and a small hash width.
    """
    (tmp_path / "feed").mkdir()
    payload = odd_tables.make_envelope(odd_tables.records(random.Random(4), 200))
    (tmp_path / "feed" / "lines.txt").write_text(f"{payload}\nnot json\n")
    return f"--text-folder {tmp_path}/feed --store {tmp_path}/store --feature-bits 10"


def test_custom_classes_and_hyperparameters_propagate_to_store_and_metrics(
    spark, run, job_options, tmp_path
):
    payload = odd_tables.make_envelope(
        [(1, "cat"), (2, "dog"), (3, "fish"), (9, "bird")] * 25
    )
    (tmp_path / "feed" / "lines.txt").write_text(payload)
    train_options = "--classes 3 1 2 --holdout-share 0.4 --nb-alpha 0.5 --sgd-alpha 0.01 --pa-c 0.25"
    train_metrics = run(
        f"train-classifiers {job_options} {train_options} --output {tmp_path}/train"
    )
    assert sum(int(row["n_right"]) for row in train_metrics) == 3 * 30
    models = ModelStore(spark, f"{tmp_path}/store").load_current(*classifier_keys(10))
    assert [(m.classes, m.setting) for m in models] == [
        ((1, 2, 3), s) for s in (0.5, 0.01, 0.25)
    ]

    eval_metrics = run(
        f"evaluate-classifiers {job_options} --by-class --output {tmp_path}/test"
    )
    assert [(row["accuracy"], row["recall"]) for row in eval_metrics] == [
        ("0.75", "1.0")
    ] * 9
    base_options = job_options.removesuffix(" --feature-bits 10")
    assert (
        run(
            f"classify {base_options} --models PA-10-10000 --output {tmp_path}/verdicts"
        )
        == []
    )
    with pytest.raises(ValueError, match="reset it first"):
        run(f"train-classifiers {job_options} --classes 0 4 --output {tmp_path}/again")


def test_ingest_and_score_report_rejected_records(run, job_options, tmp_path, caplog):
    expected = [{"fault": "bad_line", "count": "1"}]
    assert (
        run(f"ingest --text-folder {tmp_path}/feed --name a --output {tmp_path}/in")
        == expected
    )
    assert run(f"score {job_options} --output {tmp_path}/scored") == expected
    assert caplog.text.count("has learned nothing") == 4


def test_import_models_and_run_a_query(spark, run, handmade_dir, tmp_path):
    table_paths = (
        f"{handmade_dir}/model_versions.parquet {handmade_dir}/model_weights.parquet"
    )
    models = run(f"import-models {table_paths} --store {tmp_path}/store")
    run(f"query model_select {handmade_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(models) == 6


def test_socket_addresses_are_validated(capsys):
    command = "train-clusters --store s --socket".split()
    assert cli.build_parser().parse_args([*command, "localhost:6100"]).socket == (
        "localhost",
        6100,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command, "localhost"])
    assert "HOST:PORT" in capsys.readouterr().err
