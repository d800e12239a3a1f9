"""Vocabulary statistics: term dictionary, hash collisions, growth and sketch-based estimates."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions import text
from moodmill.operators import evaluation, features
from moodmill.operators.ranking import merge_salt, unpartitioned_window
from moodmill.settings import FEATURE_BITS, LABELS
from moodmill.storage.reuse import checkpoint

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def _explode_terms(
    posts: DataFrame, stop_words: Collection[str], *columns: str | Column
) -> DataFrame:
    """Return one row per term occurrence; a post with no terms gets one row with a null term."""
    terms_df = posts.select(
        *columns, text.extract_terms(F.col("text"), stop_words).alias("terms")
    )
    return terms_df.withColumn("term", F.explode_outer("terms")).drop("terms")


def compute_term_frequencies(
    posts: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Compute each term's occurrence count and its overall and per-label document frequency."""
    # Emit each post's terms twice: with duplicates to count occurrences, then deduplicated to
    # count posts.
    terms_df = features.with_terms(posts, stop_words).select(
        "label",
        F.size("terms").alias("n_terms"),
        F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias("pos", "term"),
    )
    return terms_df.groupBy("term").agg(
        F.expr("count_if(pos < n_terms) AS n_uses"),
        F.expr("count_if(pos >= n_terms) AS n_rows"),
        *(
            F.expr(f"count_if(pos >= n_terms AND label = {c}) AS n_rows_{c}")
            for c in LABELS
        ),
    )


def term_dictionary(
    posts: DataFrame, stop_words: Collection[str], bits: int = FEATURE_BITS
) -> DataFrame:
    """Extend `compute_term_frequencies` with each term's bucket and that bucket's term count."""
    n_bucket_terms = (
        F.count("*").over(Window.partitionBy("feature")).alias("n_bucket_terms")
    )
    return features.with_feature_index(
        compute_term_frequencies(posts, stop_words), bits
    ).select(
        "term", "feature", "n_uses", "n_rows", "n_rows_0", "n_rows_4", n_bucket_terms
    )


def compute_hash_collisions(
    posts: DataFrame, stop_words: Collection[str], hash_widths: Sequence[int]
) -> DataFrame:
    """For each hash width, count the colliding terms and their share of all term occurrences."""
    term_counts_df = (
        _explode_terms(posts, stop_words)
        .dropna()
        .groupBy("term")
        .agg(F.count("*").alias("uses"))
    )
    # A narrower bucket index is the low bits of a wider one, so each term is hashed only once.
    summary_df = (
        features.with_feature_index(term_counts_df, max(hash_widths))
        .withColumn("feature_bits", F.explode(F.lit(list(hash_widths))))
        .groupBy("feature_bits", F.expr("feature % shiftleft(1, feature_bits)"))
        .agg(F.count("*").alias("terms"), F.sum("uses").alias("uses"))
        .groupBy("feature_bits")
        .agg(
            F.expr("sum(terms) AS n_terms"),
            F.expr("count(*) AS n_buckets"),
            F.expr("sum(if(terms > 1, terms, 0)) AS n_colliding"),
            F.expr("max(terms) AS max_terms"),
            F.expr("sum(if(terms > 1, uses, 0)) / sum(uses) AS colliding_share"),
        )
    )
    return evaluation.reindex_by_values(summary_df, "feature_bits", hash_widths).fillna(
        0
    )


def compute_vocabulary_growth(
    posts: DataFrame, stop_words: Collection[str], bits: int = FEATURE_BITS
) -> DataFrame:
    """Count each batch's distinct terms and first-seen terms and buckets, with running totals."""
    batch_terms_df = checkpoint(
        _explode_terms(posts, stop_words, "batch_no").distinct()
    )
    first_batch = F.min("batch_no").alias("batch_no")
    new_terms_df = features.with_feature_index(
        batch_terms_df.dropna().groupBy("term").agg(first_batch), bits
    )
    is_new_bucket = (
        F.row_number().over(Window.partitionBy("feature").orderBy("batch_no")) == 1
    )
    new_counts_df = (
        new_terms_df.withColumn("opens_bucket", is_new_bucket)
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("n_new_terms"),
            F.count_if("opens_bucket").alias("n_new_buckets"),
        )
    )
    cumulative_window = unpartitioned_window("batch_no")
    return (
        batch_terms_df.groupBy("batch_no")
        .agg(F.count("term").alias("n_terms"))
        .join(new_counts_df, "batch_no", "left")
        .fillna(0)
        .select(
            "batch_no",
            "n_terms",
            "n_new_terms",
            F.sum("n_new_terms").over(cumulative_window).alias("n_terms_so_far"),
            "n_new_buckets",
            F.sum("n_new_buckets").over(cumulative_window).alias("n_buckets_so_far"),
        )
    )


def estimate_vocabulary_size(
    posts: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Estimate per-batch and cumulative distinct terms with HyperLogLog. No terms are shuffled."""
    return (
        _explode_terms(posts, stop_words, "batch_no", merge_salt())
        .groupBy("batch_no", "lane")
        .agg(
            F.count("term").alias("n"),
            F.hll_sketch_agg("term", HLL_REGISTER_BITS).alias("terms"),
        )
        .groupBy("batch_no")
        .agg(F.sum("n").alias("n_uses"), F.hll_union_agg("terms").alias("terms"))
        .withColumn(
            "terms_so_far",
            F.hll_union_agg("terms").over(unpartitioned_window("batch_no")),
        )
        .select(
            "batch_no",
            "n_uses",
            F.hll_sketch_estimate("terms").alias("approx_terms"),
            F.hll_sketch_estimate("terms_so_far").alias("approx_terms_so_far"),
        )
    )


def find_frequent_terms(
    labelled_posts: DataFrame, stop_words: Collection[str], min_share: float = 0.001
) -> DataFrame:
    """Find all terms with at least `min_share` of a label's occurrences, using fixed-size sketches.

    A frequent-items sketch never underestimates, and at this size it overestimates by less than a
    fifth of `min_share`, so terms up to that far below the threshold may also be returned.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _explode_terms(labelled_posts, stop_words, "label", merge_salt())
        .dropna()
        .groupBy("label", "lane")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        )
        .groupBy("label")
        .agg(
            F.expr("sum(n) AS n_label_uses"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "label", f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_label_uses"
        )
        .toDF("label", "term", "approx_uses", "n_label_uses")
        .filter(F.col("approx_uses") / F.col("n_label_uses") >= min_share)
    )
