"""What every filter of a chain removes, in every possible order.

A filter fails some rows.  For each part of the table and range of row ids, the failing ids of
every filter form a sorted posting list.  The size of the union of any set of lists says what
those filters remove together, so every order and step follows from the sizes of all unions;
these are added up over the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.stored import stored
from covisit.shipping import ship_by_value

#: The text filters: few words, repeated words, many capitals, odd signs, copies of an earlier text.
TEXT_FILTERS = "ABCDE"
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
MIN_WORDS = 200
#: Row ids in a range, as a power of two.
RANGE_BITS = 16

ship_by_value(__name__)


def failed_checks(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text has under 200 words, under half of them distinct, over 2 % capitals, odd signs."""
    data = text.encode("utf-8", "replace")
    words = data.split()  # at ASCII white space only
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return len(words) < MIN_WORDS, 2 * len(set(words)) < len(words), 50 * capitals > len(text), len(data) > len(data.translate(None, SIGNS))


def failing_texts(docs: DataFrame, part: str = "source") -> DataFrame:
    """``(row, part, doc_id, A, B, C, D, E)`` per document: which of the text filters it fails.

    Null texts are empty, and a null part is the empty string.  E fails every text that a smaller
    ``doc_id`` has too; a document without an id never fails it.  Each row counts by itself, also
    where ids repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            digests = pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "replace")) for t in texts], pa.binary())
            checks = [pa.array(c, pa.bool_()) for c in zip(*map(failed_checks, texts))] or [pa.array([], pa.bool_())] * 4
            yield pa.RecordBatch.from_arrays([batch["row"], batch["part"], batch["doc_id"], digests, *checks], ["row", "part", "doc_id", "digest", *"ABCD"])

    columns = [F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "doc_id"]
    texts = docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    checked = texts.mapInArrow(run, f"row long, part string, doc_id {id_type}, digest binary, A boolean, B boolean, C boolean, D boolean")
    checked = stored(checked, "checked")
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return checked.join(firsts, ["digest", "doc_id"], "left").withColumn("E", copy).drop("digest", "first")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists: the shorter one gallops through the other, whose runs are copied whole."""
    if len(a) < len(b):
        a, b = b, a
    at = np.searchsorted(a, b)
    new = ~common(b, a, at)
    return np.insert(a, at[new], b[new])


def common(ids: np.ndarray, others: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Which of the ``ids`` are in the sorted list ``others``."""
    at = np.searchsorted(others, ids) if at is None else at
    found = at < len(others)
    found[found] = others[at[found]] == ids[found]
    return found


def union_sizes(lists: Sequence[np.ndarray]) -> list[int]:
    """Sizes of the unions of all sets of lists; bit *i* of a set's place stands for list *i*."""
    unions = [np.empty(0, np.int64)]
    for ids in lists:
        unions += [merged(union, ids) for union in unions]
    return [len(union) for union in unions]


def audit(rows: DataFrame, filters: Sequence[str], outcomes: Sequence[str]) -> DataFrame:
    """One row per ``part``, order of the filters and step in that order.

    ``rows`` has a unique ``row`` id, ``part`` and a boolean column for each filter (it fails the
    row) and outcome (such as: the row is good); null is false.  Counts are those of the part:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the step's filter, but was
    removed before), ``unique_fails`` (fails this filter only), each outcome's rows removed by the
    step as ``<outcome>_lost``, and ``shapley``: what the filter removes, summed over all orders.
    """
    names, sets = [*filters, *outcomes], 2 ** len(filters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = []
            for postings in batch[names].itertuples(index=False):
                fails = postings[: len(filters)]
                own = [[ids[common(ids, outcome)] for ids in fails] for outcome in postings[len(filters) :]]
                sizes.append([size for lists in (fails, *own) for size in union_sizes(lists)])
            yield pd.DataFrame({"part": batch["part"], "n": batch["n"], "sizes": sizes})

    def postings(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(name), F.col("row")))).alias(name)

    ranges = rows.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(F.count(F.lit(1)).alias("n"), *map(postings, names))
    sizes = ranges.drop("range").mapInPandas(run, "part string, n long, sizes array<long>")
    sums = [F.sum(F.col("sizes")[i]) for i in range(sets * (1 + len(outcomes)))]
    totals = sizes.groupBy("part").agg(F.sum("n").alias("n"), F.array(*sums).alias("sizes"))

    orders = list(permutations(range(len(filters))))
    own = np.array(orders).ravel()
    after = np.cumsum(1 << np.array(orders), axis=1).ravel()
    steps = {"filter_order": ["".join(filters[i] for i in order) for order in orders for _ in order], "step": np.tile(np.arange(1, len(filters) + 1), len(orders))}

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, n, sizes in (row for batch in batches for row in batch.itertuples(index=False)):
            failed, *lost = np.asarray(sizes).reshape(-1, sets)
            removed = failed[after] - failed[after - (1 << own)]
            counts = {
                "kept": n - failed[after],
                "removed": removed,
                "redundant": failed[1 << own] - removed,
                "unique_fails": failed[-1] - failed[sets - 1 - (1 << own)],
                **{f"{name}_lost": gone[after] - gone[after - (1 << own)] for name, gone in zip(outcomes, lost)},
                "shapley": np.array([removed[own == i].sum() for i in range(len(filters))])[own],
            }
            yield pd.DataFrame({"part": part, **steps, **counts})

    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in outcomes), "shapley"]
    return totals.mapInPandas(expand, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
