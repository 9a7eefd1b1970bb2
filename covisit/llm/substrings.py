"""Passages that repeat anywhere in a corpus, found with FM-indexes.

Documents are cut into segments whose key depends only on the words of their windows (the
smallest hash of an eight-word run), so equal windows always meet under one key.  Keys
whose eight words occur once are dropped.  The segments left are dealt into shards by key.  Each shard builds
an FM-index over a wavelet matrix, searches every window backwards in it, and learns where
the window's words start first.

A passage in very many documents has other neighbours in each, and so very many segments
under one key.  Segments of such keys are taken apart, and each window finds its first place
by a digest of all its words, which spreads the key over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.stored import stored
from covisit.shipping import ship_by_value

#: Words of a window and of a hashed run, windows in a segment at most, segments in a shard.
WINDOW, GRAM, RUN, SHARD = 20, 8, 32, 20_000
#: The most segments of a key that stay together in a shard.
CROWD = 1000
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACE = ["doc_id", "version", "start"]

ship_by_value(__name__)


class FMIndex:
    """Backward search over a sequence of symbols, for patterns of up to 32 of them.

    The sequence must end with a symbol that no pattern holds.
    """

    def __init__(self, text: np.ndarray) -> None:
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        step = 1
        while step <= 16:  # order suffixes by their first 2, 4, ... 32 symbols
            ahead = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
            rank = np.unique(rank * (len(text) + 2) + ahead, return_inverse=True)[1]
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])  # where each symbol's suffixes begin
        last = text[self.suffixes - 1]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, -len(ones) % 64 + 64)), bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(len(self.first) - 1)
        self.origin = self._down(symbols, np.zeros(len(symbols), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, counts, zeros in self.levels:
            ones = counts[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of suffixes that start with it.

        Patterns found fewer than ``least`` times get an empty range; their search ends early.
        """
        ranges = np.zeros((2, len(patterns)), np.int64)
        live, low, high = np.arange(len(patterns)), ranges[0], ranges[0] + len(self.suffixes)
        for column in patterns.T[::-1]:
            symbols = column[live]
            begin = self.first[symbols] - self.origin[symbols]
            low, high = begin + self._down(symbols, low), begin + self._down(symbols, high)
            often = high - low >= least
            live, low, high = live[often], low[often], high[often]
        ranges[:, live] = low, high
        return ranges[0], ranges[1]


def repeats_in_shard(rows: pd.DataFrame, window: int = WINDOW) -> np.ndarray:
    """Bit *i* of each segment: whether its window *i* starts earlier in another place."""
    words = [w.split(" ") for w in rows["words"]]
    sizes = np.array([len(w) + 1 for w in words])
    text = pd.factorize(np.array([x for w in words for x in (*w, "")], object))[0] + 1
    starts = np.cumsum(sizes) - sizes
    counts = sizes - window
    segment = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[segment] + offset
    index = FMIndex(text)
    low, high = index.search(text[at[:, None] + np.arange(window)], least=2)
    found = np.flatnonzero(high > low)
    place = [rows[c].to_numpy()[segment] for c in ("version", "doc_id", "known")]
    order = np.lexsort([rows["start"].to_numpy()[segment] + offset, *place])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first = np.full(len(index.suffixes), len(order))
    np.minimum.at(first, low[found], rank[found])
    later = found[first[low[found]] < rank[found]]
    gone = np.zeros(len(rows), np.int64)
    np.bitwise_or.at(gone, segment[later], 1 << offset[later])
    return gone


def find_segments(texts: pa.Array, window: int = WINDOW) -> pd.DataFrame:
    """``(row, start, n, key, times)``: runs of up to ``RUN`` windows of a text with one smallest hash.

    ``times`` is how often the words behind that hash occur in the segment.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = pc.list_flatten(split)
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[real]
    words = flat.filter(pa.array(real)).dictionary_encode()
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    total = len(hashes) - window + 1
    if total <= 0:
        return pd.DataFrame({"row": [], "start": [], "n": [], "key": [], "times": []}, dtype=np.int64)
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for j in range(GRAM):
        grams = grams * BASE + hashes[j : j + len(grams)]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    keys = grams[:total].copy()
    for j in range(1, window - GRAM + 1):
        np.minimum(keys, grams[j : j + total], out=keys)
    inside = np.flatnonzero(row[:total] == row[window - 1 :])
    keys, row_of, begins = keys[inside], row[inside], np.searchsorted(row, np.arange(len(texts)))
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (row_of[1:] != row_of[:-1])])[: len(keys)]
    run = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    cut = np.flatnonzero(run % RUN == 0)
    n, at, key = np.diff(np.append(cut, len(keys))), inside[cut], keys[cut]
    times = np.zeros(len(cut), np.int64)
    for j in range(RUN + window - GRAM):
        times += (grams[np.minimum(at + j, len(grams) - 1)] == key) & (j < n + window - GRAM)
    return pd.DataFrame({"row": row_of[cut], "start": at - begins[row_of[cut]], "n": n, "key": key.view(np.int64), "times": times})


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``size`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def flat_parts(parts: pa.Array, *values: str) -> tuple[np.ndarray, ...]:
    """The row, ``start``, ``n`` and ``values`` of every segment in lists of segments."""
    flat = pc.list_flatten(parts)
    return pc.list_parent_indices(parts).to_numpy(), *(pc.struct_field(flat, name).to_numpy(zero_copy_only=False) for name in ("start", "n", *values))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text, sha256)``: each document without repeated passages.

    A word goes if it lies in ``window`` consecutive words that also start earlier: in a
    smaller ``doc_id`` (null first) or higher up.  Kept words are joined by single spaces.
    Null and empty texts have no words.  Identical rows count as one document.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            found = find_segments(batch["text"], window)
            own = batch.select(["doc_id", "version"]).take(pa.array(found["row"], pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found["start"], pa.int32()), pa.array(found["n"], pa.int32()), pa.array(found["key"], pa.int64()), pa.array(found["times"], pa.int32())], ["doc_id", "version", "start", "n", "key", "times"])

    found = stored(docs.mapInArrow(segments, "doc_id long, version long, start int, n int, key long, times int"), "segments")
    repeated = found.groupBy("key").agg(F.sum("times").alias("seen")).where("seen > 1").select("key", (F.col("seen") > CROWD).alias("crowded"))
    wanted = found.join(repeated, "key").groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "key", "crowded")).alias("parts"))
    wanted = stored(wanted, "repeated-segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            row, start, n, key, crowded = flat_parts(batch["parts"], "key", "crowded")
            words = [split_words(text) for text in batch["text"].to_pylist()]
            runs = [b" ".join(words[r][s:e]) for r, s, e in zip(row.tolist(), start.tolist(), (start + n + window - 1).tolist())]
            own = batch.select(["doc_id", "version"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(start), pa.array(n), pa.array(key), pa.array(crowded), pa.array(runs, pa.binary()).cast(pa.string())], ["doc_id", "version", "start", "n", "key", "crowded", "words"])

    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))
    texts = docs.alias("d").join(wanted.alias("w"), same("d", "w")).select("d.*", "w.parts")
    places = texts.mapInArrow(cut, "doc_id long, version long, start int, n int, key long, crowded boolean, words string")
    places = stored(places.withColumn("segment", F.xxhash64("key", "words")), "passages")

    shards = places.count() // SHARD + 1
    place = F.struct(*PLACE)
    distinct = places.groupBy("crowded", "key", "segment").agg(F.min(place).alias("place"), F.min("words").alias("words"))
    distinct = distinct.select("crowded", "key", "segment", "words", F.coalesce("place.doc_id", F.lit(0)).alias("doc_id"), F.col("place.doc_id").isNotNull().alias("known"), "place.version", "place.start")

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        return shard[["key", "segment", "doc_id", "known", "version", "start"]].assign(gone=repeats_in_shard(shard, window))

    owner = ["known", "doc_id", "version", "start", "key", "segment"]

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            words = [w.split(" ") for w in batch["words"].to_pylist()]
            part, offset = np.array([(i, j) for i, w in enumerate(words) for j in range(len(w) - window + 1)]).T
            digests = [hashlib.blake2b(" ".join(words[i][j : j + window]).encode(), digest_size=16).digest() for i, j in zip(part.tolist(), offset.tolist())]
            own = batch.select(owner).take(pa.array(part))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(offset, pa.int32()), pa.array(digests, pa.binary())], [*owner, "offset", "digest"])

    marked = distinct.where("not crowded").groupBy(F.pmod(F.xxhash64("key"), F.lit(shards))).applyInPandas(search, "key long, segment long, doc_id long, known boolean, version long, start int, gone long")
    windows = distinct.where("crowded").mapInArrow(take_apart, "known boolean, doc_id long, version long, start int, key long, segment long, offset int, digest binary")
    place = F.struct("known", "doc_id", "version", (F.col("start") + F.col("offset")).alias("at"), *owner[3:], "offset")
    kept = windows.groupBy("digest").agg(F.min(place).alias("first")).select("first.*").groupBy(*owner).agg(F.expr("~bit_or(shiftleft(1L, offset))").alias("gone"))
    marked = marked.unionByName(kept)  # without the segments of crowded keys that keep no window
    first = (F.coalesce("p.doc_id", F.lit(0)) == F.col("m.doc_id")) & (F.col("p.doc_id").isNotNull() == F.col("known")) & (F.col("p.version") == F.col("m.version")) & (F.col("p.start") == F.col("m.start"))
    marked = places.drop("words").alias("p").join(marked.alias("m"), (F.col("p.key") == F.col("m.key")) & (F.col("p.segment") == F.col("m.segment")), "left")
    marked = marked.select("p.doc_id", "p.version", "p.start", "p.n", F.when(first, F.col("gone")).otherwise(-1).alias("gone")).where("gone & (shiftleft(1L, n) - 1) != 0")
    marked = stored(marked.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n", "gone")).alias("parts")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            row, start, n, gone = flat_parts(batch["parts"], "gone")
            part, offset = np.nonzero((gone[:, None] >> np.arange(RUN) & 1).astype(bool) & (np.arange(RUN) < n[:, None]))
            begins, bounds = start[part] + offset, np.searchsorted(row[part], np.arange(batch.num_rows + 1))
            rows = []
            for i, text in enumerate(batch["text"].to_pylist()):
                words, removed = split_words(text), 0
                kept = words
                if bounds[i] < bounds[i + 1]:
                    at, size = begins[bounds[i] : bounds[i + 1]], len(words) + 1
                    keep = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + window, minlength=size))[:-1] == 0
                    kept = list(compress(words, keep.tolist()))
                    removed = len(words) - len(kept)
                joined = b" ".join(kept)
                rows.append((len(words), removed, joined.decode(), hashlib.sha256(joined).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "text", "sha256"])

    whole = docs.alias("d").join(marked.alias("m"), same("d", "m"), "left").select("d.doc_id", "d.text", "m.parts")
    return whole.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string, sha256 string")
