"""Group variants of the same line into families using only built-in Spark SQL functions.

Variants share nearly all their segments, so a segment search generates each pair of them hundreds
of times. It is cheaper to compare variants directly and search only across families. Family
assignment affects the execution plan, never the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.operators.joins import broadcast_if_small, skew_aware_join
from moodmill.storage.staging import Workspace

# A line is fingerprinted by the phrases (word n-grams) ending at these word offsets from each end.
# The offsets are unevenly spaced so that phrases still align if a few words are added or removed.
PHRASE_OFFSETS = (4, 10, 11, 13, 17)
PHRASE_WORDS = 4

# Minimum number of lines that must share a phrase for it to seed a family.
MIN_FAMILY_SIZE = 16

# Minimum similarity (fraction of distinct words shared) between a line and its representative.
MIN_LIKENESS = 0.5

# Floor on a line's distinct word count, as a fraction of its total word count. Without it, a few
# edits would dominate the similarity score of a highly repetitive line.
MIN_DIVERSITY = 0.2


def _hash_phrases(line: Column, length: Column) -> Column:
    """Hash the phrases near both ends of the line, each combined with the line's length bucket."""

    def hash_phrase(offset: int, direction: int) -> Column:
        affix = F.substring_index(line, " ", direction * offset)
        phrase = F.substring_index(affix, " ", -direction * PHRASE_WORDS)
        # Each end uses different bucket boundaries so that no single boundary splits a family.
        return F.xxhash64(phrase, F.floor(F.log2(length) + direction / 4))

    return F.array_distinct(
        F.array(
            *(
                hash_phrase(n, direction)
                for n in PHRASE_OFFSETS
                for direction in (1, -1)
            )
        )
    )


def _count_representative_votes(lines: DataFrame, work: Workspace) -> DataFrame | None:
    """Return each line's candidate representatives (`named`) with their vote `count`.

    Each of a line's frequent phrases votes for one representative: among the lines containing the
    phrase, one with the most common set of frequent phrases. Returns None if no phrase is frequent.
    """
    phrases = _hash_phrases(F.col("line"), F.col("length"))
    line_phrases = lines.select("number", "copies", F.explode(phrases).alias("phrase"))
    frequent_phrases = (
        line_phrases.groupBy("phrase").count().filter(F.col("count") >= MIN_FAMILY_SIZE)
    )
    frequent_phrases = work.store(frequent_phrases.select("phrase"), "frequent-phrases")
    if frequent_phrases.isEmpty():
        return None
    phrase_sets = skew_aware_join(
        line_phrases, frequent_phrases, "phrase", spread_by="number"
    ).groupBy("number", "copies")
    phrase_sets = phrase_sets.agg(
        F.sort_array(F.collect_list("phrase")).alias("phrases")
    )
    phrase_sets = work.store(phrase_sets, "phrase-holders")
    rank = F.struct(
        F.count("*").alias("lines"), F.max(F.struct("copies", "number")).alias("line")
    )
    representatives = (
        phrase_sets.groupBy("phrases")
        .agg(rank.alias("rank"))
        .withColumn("phrase", F.explode("phrases"))
        .groupBy("phrase")
        .agg(F.max("rank").alias("named"))
    )
    line_phrases = phrase_sets.select("number", F.explode("phrases").alias("phrase"))
    votes = skew_aware_join(
        line_phrases, work.store(representatives, "named"), "phrase", spread_by="number"
    )
    return work.store(votes.groupBy("number", "named").count(), "votes")


def find_families(lines: DataFrame, work: Workspace) -> DataFrame | None:
    """Return the distinct `lines` similar to a representative, or None if no phrase is frequent.

    `lines` must have `number` (a non-negative id), `line`, `length` and `copies`. Each line selects
    the sufficiently similar representative with the most votes from its phrases. That
    representative's own selection becomes the line's `head`. The result also adds `likeness`
    (similarity to the head, or 0 if not computed) and `family`, a negative id that cannot collide
    with a line id.
    """
    lines = lines.select("number", "line", "length", "copies")
    votes = _count_representative_votes(lines, work)
    if votes is None:
        return None
    votes = votes.withColumn("choice", F.col("named.line.number"))
    candidate_lines = lines.join(
        broadcast_if_small(votes.select("number")), "number", "semi"
    )
    candidate_lines = work.store(candidate_lines, "voters")

    words = F.split("line", " ")
    word_sets = candidate_lines.withColumns(
        {"words": F.array_distinct(words), "n": F.size(words)}
    )
    weight = F.greatest(F.size("words"), F.col("n") * MIN_DIVERSITY)
    word_sets = word_sets.select("number", "words", weight.alias("weight"))
    representative_ids = broadcast_if_small(votes.select("choice").distinct())
    representatives = word_sets.toDF("choice", "model", "model_weight").join(
        representative_ids, "choice"
    )
    symmetric_diff_size = (
        F.size("words")
        + F.size("model")
        - 2 * F.size(F.array_intersect("words", "model"))
    )
    candidate_pairs = word_sets.join(broadcast_if_small(votes), "number")
    best_matches = (
        skew_aware_join(
            candidate_pairs,
            work.store(representatives, "models"),
            "choice",
            spread_by="number",
        )
        .withColumn(
            "likeness",
            1 - symmetric_diff_size / (F.col("weight") + F.col("model_weight")),
        )
        .filter(F.col("likeness") >= MIN_LIKENESS)
        .groupBy("number")
        .agg(F.max(F.struct("count", "named", "choice", "likeness")).alias("best"))
    )
    best_matches = work.store(
        best_matches.select("number", "best.choice", "best.likeness"), "choices"
    )
    assignments = skew_aware_join(
        best_matches,
        best_matches.drop("likeness").toDF("choice", "head"),
        "choice",
        "number",
    )
    similarity = F.when(F.col("choice") == F.col("head"), F.col("likeness")).otherwise(
        0
    )
    assignments = assignments.withColumns(
        {"likeness": similarity, "family": F.bitwise_not("head")}
    )
    return work.store(
        candidate_lines.join(broadcast_if_small(assignments.drop("choice")), "number"),
        "families",
    )
