"""Queries that apply each operator to a full table with production settings.

Every query takes `(spark, data_dir)`. The directory contains `NAME.parquet` for `documents`
(`doc_id`, `text`), `labels` (`doc_id`, `toxic`), `pages` (`page_id`, `url`, `html`) and `benchmark`
(`item_id`, `text`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import pii
from moodmill.llm.decontamination import find_contained_items, flag_contaminated
from moodmill.llm.exact_duplicates import find_exact_duplicates
from moodmill.llm.html_text import main_text
from moodmill.llm.katz import fit_katz
from moodmill.llm.line_duplicates import remove_repeated_lines
from moodmill.llm.near_duplicates import find_near_duplicates
from moodmill.llm.packing import tokenize_and_split, pack_pieces
from moodmill.llm.toxicity import ToxicityModel, fit_toxicity
from moodmill.llm.warc import WarcCollection
from moodmill.sources.tables import spread
from moodmill.storage.folders import new_scratch_path

TOXICITY_THRESHOLD = 0.5

# Number of folds; one fold is held out from training for evaluation.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a text table, repartitioning it across cores if it is a single small file."""
    df = read_table(spark, data_dir, name)
    files = df.inputFiles()
    return spread(df, f"{data_dir}/{name}.parquet", key) if len(files) == 1 else df


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the first of `n_folds` folds. Null ids always are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise into pieces and add `ids_crc32`. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_split(documents, path).withColumn("ids_crc32", F.crc32("ids"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `held_out` flag, toxicity `score` and `predicted` label (0 or 1)."""
    documents = read_texts(spark, data_dir)
    score = train_toxicity_model(documents, data_dir).score(F.col("text"))
    return documents.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, read them back, and return payload size, SHA-1 and record metadata."""
    collection = WarcCollection(spark, new_scratch_path(spark, "pages"))
    collection.write(read_texts(spark, data_dir, "pages", "page_id"))
    return collection.pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fit without `held_out` rows."""
    documents = read_texts(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = fit_katz(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main `text` and its length in code points."""
    pages = read_texts(spark, data_dir, "pages", "page_id")
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def build_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, plus all `spans` as a string."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = read_texts(spark, data_dir).withColumn(
        "found", pii.detect_pii(F.col("text"))
    )
    plain = F.filter("found", lambda span: ~span["disguised"])
    return detections.select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        F.sha2(format_spans(plain), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, containment score and matching benchmark items."""
    documents = read_texts(spark, data_dir)
    matches = find_contained_items(documents, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(documents, matches)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and `kept` flag at Jaccard >= 0.8 on four-word shingles."""
    return find_near_duplicates(
        read_texts(spark, data_dir), shingle_words=4, threshold=0.8
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document and report which line each duplicates."""
    return remove_repeated_lines(read_texts(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring whitespace) and `kept` flag."""
    return find_exact_duplicates(read_texts(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a 2,048-token sequence."""
    return pack_pieces(tokenize_documents(read_texts(spark, data_dir)).drop("ids"))
