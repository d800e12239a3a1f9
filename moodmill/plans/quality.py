"""Queries that score the test posts with the stored classifiers and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.models import CLASSIFIERS, NB, PA, SGD
from moodmill.operators import bayes, evaluation, inspection, scoring
from moodmill.plans.inputs import TEST, Inputs

MARGIN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _classify_test_posts(
    spark: SparkSession, data_dir: str, *classifiers: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return scoring.classify(
        inputs.labelled_vectors(TEST), inputs.classifiers(*classifiers)
    )


def _compute_test_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return scoring.with_margins(inputs.labelled_vectors(TEST), inputs.classifiers())


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored naive Bayes model's scores and prediction for each test post with text."""
    inputs = Inputs(spark, data_dir)
    (model,) = inputs.classifiers(NB)
    return bayes.predict(model, inputs.vectors(TEST)).select(
        "row_id", "label", "score_0", "score_4", "margin", "prediction"
    )


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both stored linear models' margins and predictions for each test post with text."""
    inputs = Inputs(spark, data_dir)
    return scoring.classify(inputs.vectors(TEST), inputs.classifiers(SGD, PA)).select(
        "row_id", "classifier", "label", "margin", "prediction"
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, recall, precision and F1 per batch and classifier."""
    return evaluation.class_metrics(
        _classify_test_posts(spark, data_dir), "batch_no", "classifier"
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers pairwise on the same posts to check if one is significantly better."""
    return evaluation.pairwise_agreement(
        _compute_test_margins(spark, data_dir), CLASSIFIERS
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority vote of the three classifiers for each batch."""
    return evaluation.majority_vote(_compute_test_margins(spark, data_dir), CLASSIFIERS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the ROC curve for each classifier."""
    return evaluation.roc_auc(_classify_test_posts(spark, data_dir), CLASSIFIERS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises each classifier's accuracy."""
    return evaluation.find_best_threshold(_classify_test_posts(spark, data_dir))


def nb_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes calibration curve: predicted versus observed positive rate."""
    return evaluation.calibration_curve(_classify_test_posts(spark, data_dir, NB))


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-confidence misclassifications per classifier and label."""
    return evaluation.confident_errors(_classify_test_posts(spark, data_dir)).select(
        "classifier", "label", "place", "row_id", "margin", "text"
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin quantiles per classifier and batch, to detect drift even without labels."""
    inputs = Inputs(spark, data_dir)
    scored_df = scoring.classify(inputs.vectors(TEST), inputs.classifiers())
    return evaluation.margin_quantiles(scored_df, MARGIN_PERCENTILES)


def top_weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most heavily weighted terms per classifier and label."""
    inputs = Inputs(spark, data_dir)
    return inspection.top_weighted_terms(
        inputs.posts(TEST), inputs.stop_words, inputs.classifiers()
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary text per batch and classifier, as a signal to retrain."""
    inputs = Inputs(spark, data_dir)
    return inspection.compute_vocabulary_coverage(
        inputs.posts(TEST), inputs.stop_words, inputs.classifiers()
    )
