"""Brute-force, Spark-free reference implementations of the library's logic, used in tests."""

import json
import math
import re
import struct
from collections import Counter, defaultdict, namedtuple
from functools import cache

import numpy as np
import pyarrow.parquet as pq

Post = namedtuple("Post", "batch_no key label vector")

MASK_32 = 0xFFFFFFFF


def _rotate_left(value, shift):
    return ((value << shift) | (value >> (32 - shift))) & MASK_32


def _scramble(word):
    return _rotate_left(word * 0xCC9E2D51 & MASK_32, 15) * 0x1B873593 & MASK_32


@cache
def murmur3(term, seed=42):
    """Return the MurmurHash3 (x86, 32-bit) of the term's UTF-8 bytes."""
    data = term.encode()
    tail_start = len(data) // 4 * 4
    state = seed
    for (word,) in struct.iter_unpack("<I", data[:tail_start]):
        state = (_rotate_left(state ^ _scramble(word), 13) * 5 + 0xE6546B64) & MASK_32
    state ^= _scramble(int.from_bytes(data[tail_start:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & MASK_32
    state = (state ^ state >> 13) * 0xC2B2AE35 & MASK_32
    return state ^ state >> 16


def terms(text, stop_words):
    tokens = re.sub("[!?']", "", text).lower().split()
    return [t for t in tokens if len(t) > 1 and t.isalnum() and t not in stop_words]


def vector(text, stop_words=(), bits=18):
    counts = Counter(murmur3(term) % 2**bits for term in terms(text, stop_words))
    norm = math.sqrt(sum(n * n for n in counts.values()))
    return {feature: n / norm for feature, n in counts.items()}


def dot(x, weights):
    return sum(value * weights.get(feature, 0.0) for feature, value in x.items())


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def stop_list(data_dir):
    return frozenset(row["word"] for row in table(data_dir, "stop_words"))


@cache
def table_posts(data_dir, name):
    """Return a stored table's posts with non-null text, sorted by (batch_no, row_id)."""
    stop_words = stop_list(data_dir)
    return sorted(
        Post(
            row["batch_no"],
            row["row_id"],
            row["feature0"],
            vector(row["feature1"], stop_words),
        )
        for row in table(data_dir, name)
        if row["feature1"] is not None
    )


def decode(payload):
    """Parse a feed line into (label, text) records; return None unless it is one JSON object."""
    try:
        members = json.loads(payload, object_pairs_hook=tuple)
    except (TypeError, ValueError):
        return None
    if not isinstance(members, tuple):
        return None
    records = []
    for _, member in members:
        fields = dict(member) if isinstance(member, tuple) else {}
        label = str(fields.get("feature0"))
        is_integer = re.fullmatch("-?[0-9]+", label) and -(2**31) <= int(label) < 2**31
        records.append((int(label) if is_integer else None, fields.get("feature1")))
    return records


@cache
def feed_posts(data_dir, name):
    """Return a feed's posts with non-null text, sorted by (batch_no, line_id, pos)."""
    lines = table(data_dir, name)
    batch_times = sorted({line["received_at"].replace(microsecond=0) for line in lines})
    posts = []
    for line in lines:
        batch_no = batch_times.index(line["received_at"].replace(microsecond=0)) + 1
        for pos, (label, text) in enumerate(decode(line["payload"]) or []):
            if text is not None:
                x = vector(text, stop_list(data_dir))
                posts.append(Post(batch_no, (line["line_id"], pos), label, x))
    return sorted(posts)


def filter_labelled(posts):
    return [post for post in posts if post.label in (0, 4)]


def group_by_batch(posts):
    batches = defaultdict(list)
    for post in posts:
        batches[post.batch_no].append(post)
    return dict(sorted(batches.items()))


def load_stored_model(data_dir, name):
    """Return the two row counts and per-slot weights of the latest model with default settings."""
    model_key = (name, 18, 5000 if name == "KM" else 10000)
    version = max(
        (
            row
            for row in table(data_dir, "model_versions")
            if (row["model"], row["feature_bits"], row["batch_size"]) == model_key
        ),
        key=lambda row: (row["saved_at"], row["model_id"]),
        default={"model_id": None, "rows_0": 0, "rows_1": 0},
    )
    slots = [{}, {}]
    for row in table(data_dir, "model_weights"):
        if row["model_id"] == version["model_id"]:
            slots[row["slot"]][row["feature"]] = row["weight"]
    return [version["rows_0"], version["rows_1"]], slots


class Classifier:
    def learn_all(self, posts):
        for post in posts:
            self.learn(post.vector, post.label)
        return self

    def n_correct(self, posts):
        return sum(self.predict(post.vector) == post.label for post in posts)

    def accuracy(self, posts):
        return self.n_correct(posts) / len(posts)

    def predict(self, x):
        return 4 if self.margin(x) > 1e-9 else 0


class NaiveBayes(Classifier):
    def __init__(self, alpha=1.0, bits=18):
        self.alpha = alpha
        self.bits = bits
        self.n_docs = Counter()
        self.total = Counter()
        self.mass = defaultdict(Counter)

    def learn(self, x, label):
        self.n_docs[label] += 1
        self.total[label] += sum(x.values())
        self.mass[label].update(x)

    def score(self, x, label):
        total = self.total[label] + self.alpha * 2**self.bits
        return math.log(self.n_docs[label] / self.n_docs.total()) + sum(
            value * math.log((self.mass[label][feature] + self.alpha) / total)
            for feature, value in x.items()
        )

    def margin(self, x):
        return (
            self.score(x, 4) - self.score(x, 0)
            if self.n_docs[0] and self.n_docs[4]
            else None
        )

    def predict(self, x):
        if self.margin(x) is None:
            return 4 if self.n_docs[4] else 0
        return super().predict(x)


class PassiveAggressive(Classifier):
    def __init__(self, c=1.0):
        self.c = c
        self.weights = defaultdict(float)
        self.intercept = 0.0

    def margin(self, x):
        return dot(x, self.weights) + self.intercept

    def learn(self, x, label):
        if x:
            y = 1 if label == 4 else -1
            tau = min(self.c, max(0.0, 1 - y * self.margin(x)))
            for feature, value in x.items():
                self.weights[feature] += tau * y * value
            self.intercept += 0.01 * tau * y


class HingeSgd(Classifier):
    """Hinge-loss SGD. Stores weights as `scale * unscaled` so L2 decay is one multiplication."""

    def __init__(self, alpha=1e-4):
        self.alpha = alpha
        self.step = 0
        self.intercept = 0.0
        self.scale = 1.0
        self.unscaled = defaultdict(float)

    @property
    def weights(self):
        return {feature: self.scale * value for feature, value in self.unscaled.items()}

    def margin(self, x):
        return self.scale * dot(x, self.unscaled) + self.intercept

    def learn(self, x, label):
        y = 1 if label == 4 else -1
        self.step += 1
        eta = 1 / (self.alpha * (self.alpha**-0.75 + self.step - 1))
        violates_margin = y * self.margin(x) <= 1
        self.scale *= 1 - eta * self.alpha
        if violates_margin:
            for feature, value in x.items():
                self.unscaled[feature] += eta * y * value / self.scale
            self.intercept += 0.01 * eta * y


CLASSIFIERS = {"NB": NaiveBayes, "SGD": HingeSgd, "PA": PassiveAggressive}


def sq_distances(vectors, centres):
    sq_norms = [dot(centre, centre) for centre in centres]
    return [
        [
            dot(x, x) - 2 * dot(x, centre) + sq_norm
            for centre, sq_norm in zip(centres, sq_norms)
        ]
        for x in vectors
    ]


def assign_clusters(vectors, centres):
    return [
        next(
            cluster for cluster, d in enumerate(distances) if d <= min(distances) + 1e-9
        )
        for distances in sq_distances(vectors, centres)
    ]


def update_centres(centres, counts, vectors, clusters):
    """Return the centres and counts after adding each vector to its cluster's running mean."""
    new_centres, new_counts = [], []
    for cluster, (centre, count) in enumerate(zip(centres, counts)):
        members = [x for x, assigned in zip(vectors, clusters) if assigned == cluster]
        total = Counter({feature: count * value for feature, value in centre.items()})
        for x in members:
            total.update(x)
        size = count + len(members)
        new_centres.append(
            {f: v / size for f, v in total.items() if v} if members else centre
        )
        new_counts.append(size)
    return new_centres, new_counts


def kmeans_step(centres, counts, posts):
    vectors = [post.vector for post in posts]
    return update_centres(centres, counts, vectors, assign_clusters(vectors, centres))


def _build_inverted_index(vectors):
    """Map each feature bucket to the indices and values of the rows that contain it."""
    index = defaultdict(list)
    for row, x in enumerate(vectors):
        for feature, value in x.items():
            index[feature].append((row, value))
    return {
        feature: tuple(map(np.array, zip(*postings)))
        for feature, postings in index.items()
    }


def pairwise_dot_products(left, right):
    """Return the matrix of dot products between the `left` and `right` vectors."""
    result = np.zeros((len(left), len(right)))
    left = _build_inverted_index(left)
    right = _build_inverted_index(right)
    for feature in left.keys() & right.keys():
        (left_rows, left_values), (right_rows, right_values) = (
            left[feature],
            right[feature],
        )
        result[np.ix_(left_rows, right_rows)] += np.outer(left_values, right_values)
    return result


def project(train_vectors, vectors):
    """Project `vectors` onto the top three SVD components of `train_vectors`.

    Returns the coordinates and the top singular values. Uses subspace iteration on the Gram
    matrix, with far more iterations than it needs to converge.
    """
    gram = pairwise_dot_products(train_vectors, train_vectors)
    basis = np.random.default_rng(1).normal(size=(len(train_vectors), 30))
    for _ in range(30):
        basis = np.linalg.qr(gram @ basis).Q
    eigenvectors, eigenvalues, _ = np.linalg.svd(basis.T @ gram @ basis, hermitian=True)
    singular_values = np.sqrt(eigenvalues[eigenvalues > 1e-9])
    left_vectors = (basis @ eigenvectors)[:, : len(singular_values)]
    coordinates = (
        pairwise_dot_products(vectors, train_vectors) @ left_vectors / singular_values
    )
    return np.pad(coordinates, [(0, 0), (0, 3)])[:, :3], np.pad(singular_values, (0, 3))
