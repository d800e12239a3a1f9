"""Small synthetic corpora and reference implementations for testing the operators."""

import re

from pyspark.sql import functions as F

from moodmill.storage.tables import create_small_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block carried component_id content digest group ids kept key label length line lines member "
    "n_lines offset packet payload range removed salt score sequence_id shard text_hash values"
).split()


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("in the way")))


def make_documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) plus the `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    )


def random_words(rng, count, vocab_size=100_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def make_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, in a null-safe sort order."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
