"""Text quality scores: a Gaussian-kernel classifier on document statistics.

Each text becomes a few statistics (word lengths, repetition, shares of character
classes).  Random Fourier features turn the kernel into a linear problem, so fitting it
takes one pass: every partition sums its share of the normal equations, whose size does
not depend on the data.  Isotonic regression then maps raw scores to probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.session import new_run_dir
from covisit.shipping import ship_by_value

#: Most labelled rows that a model is fitted on, Fourier features, partitions that sum, score bins.
MAX_ROWS, FEATURES, PARTS, BINS = 200_000, 384, 16, 2000
THRESHOLD = 0.3
WIDTH, RIDGE, SEED = 4.0, 1e-3, 11

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:", "bang": b"!?", "bar": b"|/\\_=~", "sign": b"#$%&*+<>@^", "wide": range(128, 256), "line": b"\n"}
CLASS_OF = np.full(256, len(_CLASSES))
for _i, _members in enumerate(_CLASSES.values()):
    CLASS_OF[list(_members)] = _i

ship_by_value(__name__)


def statistics(text: str | None) -> list[float]:
    """What a text's score depends on; zeros for null and empty texts."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * (len(_CLASSES) + 9)
    shares = np.bincount(CLASS_OF, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=len(_CLASSES) + 1)[:-1] / len(data)
    n, lengths = len(words), np.fromiter(map(len, words), float, len(words))
    counts = Counter(words)
    return [
        *np.sqrt(shares),
        np.log1p(len(data)) / 4,
        np.log1p(n) / 4,
        lengths.mean() / 4,
        lengths.std() / 4,
        (lengths <= 1).mean(),
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        1.0,
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, x)``: a hash of every text, and its statistics."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "x": [statistics(t) for t in batch["text"]]})

    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    return docs.mapInPandas(run, docs.select("doc_id", "version", F.array(F.lit(0.0)).alias("x")).schema)


@dataclass
class Model:
    """A fitted classifier; ``knots`` and ``levels`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def fourier(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
        waves = np.cos((x - self.mean) / self.scale @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.fourier(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.knots, self.levels)


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to ``positives / totals``, by pooling neighbours."""
    pools: list[list[float]] = []
    for p, n in zip(positives, totals):
        pools.append([p, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + p, pools[-1][1] + n, pools[-1][2] + k]
    return np.concatenate([np.full(k, p / n) for p, n, k in pools])


def fit(rows: DataFrame, max_rows: int = MAX_ROWS) -> Model | None:
    """Fits on ``rows`` (``x``, ``label`` 0 or 1), thinned by hash if there are over ``max_rows``.

    Without rows there is no model.
    """
    total = rows.count()
    if not total:
        return None
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("x"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    rows = rows.select("x", F.col("label").cast("double").alias("label")).repartition(PARTS)
    size = len(rows.first().x)
    sums = rows.agg(*(f(F.get("x", F.lit(i))) for i in range(size) for f in (F.avg, F.stddev_pop))).first()
    mean, scale = np.array(sums[::2]), np.array(sums[1::2])
    model = Model(mean, np.where(scale > 1e-9, scale, 1.0), np.empty(0), np.empty(0), np.empty(0))

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.fourier(np.stack(batch["x"]))
            total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"part": [total.tobytes()]})

    parts = rows.mapInPandas(normal_equations, "part binary").collect()  # one fixed-size row from each of PARTS tasks
    total = sum(np.frombuffer(p.part).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    gram, target = total[:, :-1], total[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(len(gram)), target)

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.clip(model.raw(np.stack(batch["x"])), -0.5, 1.5)
            yield pd.DataFrame({"bin": np.round(raw * BINS / 2).astype(int), "label": batch["label"]})

    bins = rows.mapInPandas(raw_scores, "bin int, label double").groupBy("bin").agg(F.sum("label"), F.count("label")).collect()
    at, positives, totals = np.array(sorted(map(tuple, bins)), float).T
    model.knots, model.levels = at * 2 / BINS, np.clip(isotonic(positives, totals), 0, 1)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``(doc_id, version, score)`` for every document: how likely its text is a good one, 0 to 1.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either teach nothing.
    Null and empty texts are scored like others, by statistics that are all zero.  Without
    any usable label every score is 0.5.  Repeated rows and ids each keep a row.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "statistics")
    with_statistics(docs).write.parquet(path)
    stats = spark.read.parquet(path)
    model = fit(stats.join(labels.select("doc_id", "label").where("label is not null"), "doc_id"), max_rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.score(np.stack(batch["x"])) if model and len(batch) else 0.5
            yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "score": score})

    return stats.mapInPandas(run, stats.select("doc_id", "version", F.lit(0.0).alias("score")).schema)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents scored below ``threshold``; all columns kept.

    A text is judged by itself, so where ids are null or repeated, only the poor texts go.
    """
    poor = quality_scores(docs, labels).where(F.col("score") < threshold).select("doc_id", "version")
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.xxhash64("d.text") == F.col("p.version"))
    return docs.alias("d").join(poor.alias("p"), same, "left_anti")
