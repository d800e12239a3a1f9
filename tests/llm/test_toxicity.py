import os
from random import Random

import pytest
from pyspark.sql import functions as F

from moodmill.llm import queries
from moodmill.llm.toxicity import fit_toxicity, load_toxicity, save_toxicity
from moodmill.storage.tables import create_small_table
from tests.llm.corpora import make_documents, random_words

# Made-up placeholders for abusive words.
INSULTS = ["grumbleweed", "snarf", "blatherskite"]


def make_text(rng, num_clean_words, num_insults):
    words = random_words(rng, num_clean_words, 500) + rng.choices(
        INSULTS, k=num_insults
    )
    return " ".join(rng.sample(words, len(words)))


def make_labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(5)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows = [(n, make_text(rng, rng.randint(20, 300), 4 * toxic)) for n, toxic in labels]
    rows += [(400, None), (401, ""), (None, "no id"), *[rows[0]] * 50]
    labels += [(400, 0), (401, 1), (None, 1), (5, None), (6, 7), (999, 1), labels[0]]
    return make_documents(spark, rows), make_labels(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_scores_unseen_and_edge_case_texts(spark, model):
    rng = Random(6)
    clean_texts = [
        None,
        "",
        " \n",
        "😀\0",
        make_text(rng, 100, 0),
        make_text(rng, 200_000, 0),
    ]
    toxic_texts = [
        make_text(rng, 100, 3).upper(),
        make_text(rng, 200_000, 0) + make_text(rng, 0, 400),
    ]
    scores = score_texts(spark, model, clean_texts + toxic_texts * 2)
    assert all(0 <= score < 0.5 for score in scores[:6]) and scores[0] == scores[1]
    assert all(0.5 <= score <= 1 for score in scores[6:]) and scores[6:8] == scores[8:]


@pytest.mark.parametrize("place", [0, 1_000, 50_000, 100_000])
def test_detects_toxic_passage_anywhere_in_long_text(model, place):
    rng = Random(place)
    words = random_words(rng, 100_000, 500)
    with_toxic_passage = [*words[:place], make_text(rng, 100, 8), *words[place:]]
    clean_score, toxic_score = model.probabilities(
        map(" ".join, (words, with_toxic_passage))
    )
    assert clean_score < 0.5 <= toxic_score


def test_score_does_not_grow_with_text_length(model):
    passage = make_text(Random(7), 2_047, 1)
    short_score, long_score = model.probabilities(
        " ".join([passage] * repeats) for repeats in (2, 50)
    )
    assert short_score == long_score


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_toxicity(spark, model, f"{tmp_path}/model")
    texts = [None, make_text(Random(8), 100, 0), make_text(Random(8), 100, 3)]
    scores = score_texts(spark, load_toxicity(spark, f"{tmp_path}/model"), texts)
    assert scores == model.probabilities(texts).tolist()


def test_training_sample_is_independent_of_partitioning(training):
    documents_df, labels_df = training
    model_a, model_b = (
        fit_toxicity(documents_df.repartition(n), labels_df, max_documents=50)
        for n in (1, 7)
    )
    assert (
        model_a.dictionaries == model_b.dictionaries
        and model_a.weights.tolist() == model_b.weights.tolist()
    )


@pytest.mark.parametrize("rows, labels", [([], []), ([(1, "fine")], [(1, 0)])])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows, labels):
    model = fit_toxicity(make_documents(spark, rows), make_labels(spark, labels))
    assert max(score_texts(spark, model, ["", "fine", "snarf " * 1000])) < 0.5
    assert score_texts(spark, model, []) == []


def test_precision_and_recall_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.score_toxicity(spark, data_dir).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
