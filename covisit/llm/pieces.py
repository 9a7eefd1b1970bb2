"""SentencePiece ids of documents and back, with giant documents encoded in parallel.

BPE models merge neighbouring pieces in a fixed order.  Each distinct word is merged once,
and giant documents are cut between characters that no piece holds side by side.

With a unigram model, a text's segmentation is the one whose pieces have the best total score.  That is a
shortest-path problem in (max, +) algebra: a chunk of text is a matrix from how far a piece
of the chunk before reaches into it to how far its own last piece reaches into the next.
The product of such matrices is associative, so the chunks of a giant document are turned
into matrices in parallel, one small scan finds the state at every boundary, and each chunk
then traces its own pieces back alone.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from covisit.session import new_run_dir
from covisit.shipping import ship_by_value

#: Characters of a chunk; texts up to this length are encoded in one go.
CHUNK = 1 << 16
#: Words whose pieces a task remembers, and the score of no path.
REMEMBERED, NEVER = 400_000, -(1 << 60)
#: The most characters of words that are worked out side by side.
SHORT = 32
BASE, MIX, SLOT_BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), 20
UNITS = re.compile(r" *[^ ]+| +")

ship_by_value(__name__)


@dataclass
class Pieces:
    """A vocabulary: pieces with a space for the word mark, their ids and whole-number scores."""

    ids: dict[str, int]
    scores: dict[str, int]
    byte_ids: list[int]
    seen: dict[str, tuple[int, list[int]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.width = max(map(len, self.scores), default=1)
        self.unknown = min(self.scores.values(), default=0) - 10_000_000
        if any(" " in piece.lstrip(" ") for piece in self.scores):
            raise ValueError("a piece spans words")
        self.longer: dict[str, set[int]] = {}  # lengths of the pieces of over four characters by their start
        for piece in self.scores:
            if len(piece) > 4:
                self.longer.setdefault(piece[:4], set()).add(len(piece))
        self.starts: dict[str, tuple[list[tuple[int, int]], list[int]]] = {}
        known = {chr(b): (self.unknown, i) for b, i in enumerate(self.byte_ids[:128])} | {p: (score, self.ids[p]) for p, score in self.scores.items()}
        hashes = np.array([self._hash(piece) for piece in known], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values, self.numbers = np.append(np.array(list(known.values()), np.int64)[order], [[NEVER, -1]], axis=0).T  # the last is for no piece
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self._slot(hashes)] = True
        self.text = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    @staticmethod
    def _hash(piece: str) -> int:
        found = 0
        for c in piece:
            found = (found * int(BASE) + ord(c) + 1) % (1 << 64)
        return found

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ hashes >> np.uint64(32)) * MIX) >> np.uint64(64 - SLOT_BITS)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, or the place after them."""
        found = np.full(hashes.shape, len(self.hashes))
        maybe = np.nonzero(self.slots[self._slot(hashes)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        found[maybe] = np.where(self.hashes[at] == wanted, at, len(self.hashes))
        return found

    def best_of_length(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words with ``n`` characters each, one after the other, and their counts.

        Words with characters outside both ASCII and the vocabulary get a count of 0.
        """
        codes = words.astype(f"U{n}").view(np.uint32).reshape(-1, n).T.astype(np.uint64) + np.uint64(1)
        each, hashes = np.arange(len(words)), np.zeros((n, len(words)), np.uint64)
        total, start, piece = np.zeros((3, n + 1, len(words)), np.int64)
        for end in range(1, n + 1):
            low = max(0, end - self.width)
            hashes[low:end] = hashes[low:end] * BASE + codes[end - 1]
            places = self._places(hashes[low:end])
            options = total[low:end] + self.values[places]
            first = options.argmax(axis=0)  # of equal scores, the longest last piece
            total[end], start[end], piece[end] = np.maximum(options[first, each], NEVER), low + first, self.numbers[places[first, each]]
        at, steps = np.full(len(words), n), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, each], -1))
            at = start[at, each]
        path = np.stack(steps[::-1], axis=1)
        path[total[n] <= NEVER // 2] = -1
        return path[path >= 0], (path >= 0).sum(axis=1)

    def single_spaced(self, texts: pa.Array) -> pa.Array:
        """The ids of texts whose words are joined by one space each; every distinct word is worked out once."""
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        stream = pc.list_flatten(split).dictionary_encode()
        words = pc.binary_replace_slice(stream.dictionary, 0, 0, " ")
        pool, begins, counts = self.each(words)
        at = stream.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(counts[at])])
        ids = pool[np.repeat(begins[at] - ends[:-1], counts[at]) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]], pa.int32()), pa.array(ids))

    def each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where each word's begin in it and how many they are."""
        lengths, words = pc.utf8_length(words).to_numpy(), words.to_numpy(zero_copy_only=False)
        counts, begins, pool, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for n in np.unique(lengths[lengths <= SHORT]).tolist():
            group = np.flatnonzero(lengths == n)
            ids, counts[group] = self.best_of_length(words[group], n)
            begins[group] = size + np.cumsum(counts[group]) - counts[group]
            pool.append(ids)
            size += len(ids)
        for i in np.flatnonzero(counts == 0).tolist():
            ids = self.best(words[i])[1]
            counts[i], begins[i] = len(ids), size
            pool.append(np.array(ids, np.int64))
            size += len(ids)
        return np.concatenate(pool).astype(np.int32), begins, counts

    def starting(self, four: str) -> tuple[list[tuple[int, int]], list[int]]:
        """Lengths and scores of the pieces at the start of up to four characters, and lengths to try beyond."""
        found = [(1, self.scores.get(four[0], self.unknown))]
        found += [(n, self.scores[four[:n]]) for n in range(2, len(four) + 1) if four[:n] in self.scores]
        result = found, sorted(self.longer.get(four, ()))
        if len(self.starts) < REMEMBERED:
            self.starts[four] = result
        return result

    def best(self, text: str, limit: int | None = None) -> tuple[int, list[int]]:
        """The best score and its ids; no piece may start at or after ``limit``.

        Characters outside the vocabulary become their UTF-8 bytes.  Of equal scores, the
        longer last piece wins.
        """
        n, score_of, starts = len(text), self.scores.get, self.starts.get
        total, start = [NEVER] * (n + 1), [0] * (n + 1)
        total[0] = 0
        for i in range(n if limit is None else min(limit, n)):
            here, four = total[i], text[i : i + 4]
            short, longer = starts(four) or self.starting(four)
            for length, score in short:
                if here + score > total[i + length]:
                    total[i + length], start[i + length] = here + score, i
            for length in longer:
                j = i + length
                if j <= n and (score := score_of(text[i:j])) is not None and here + score > total[j]:
                    total[j], start[j] = here + score, i
        ids, j = [], n
        while j > 0 and total[n] > NEVER:
            piece = text[start[j] : j]
            ids += [self.ids[piece]] if piece in self.scores else [self.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace"))]
            j = start[j]
        return total[n], ids[::-1]

    def words(self, text: str) -> tuple[int, list[int]]:
        """Like ``best`` for a text that starts where no piece crosses: word by word."""
        total, ids = 0, []
        for word in UNITS.findall(text):
            found = self.seen.get(word)
            if found is None:
                found = self.best(word)
                if len(self.seen) < REMEMBERED:
                    self.seen[word] = found
            total += found[0]
            ids += found[1]
        return total, ids

    def span(self, text: str, entry: int, size: int, exit: int) -> tuple[int, list[int]]:
        """The best pieces from ``entry`` to ``exit`` characters after ``size``, the last starting before it."""
        cuts = [m.start() for m in re.finditer(r"(?<=[^ ]) ", text[:size])] if size > entry else []
        cuts = [c for c in (cuts[:1] + cuts[-1:]) if c >= entry]
        if not cuts:
            return self.best(text[entry : size + exit], max(size - entry, 0))
        parts = [self.best(text[entry : cuts[0]]), self.words(text[cuts[0] : cuts[-1]]), self.best(text[cuts[-1] : size + exit], size - cuts[-1])]
        score = NEVER if parts[2][0] == NEVER else sum(p[0] for p in parts)
        return score, [i for p in parts for i in p[1]]

    def chunks(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """The text in chunks of ``size`` characters, each with what a piece may reach into."""
        for at in range(0, len(text), size):
            yield min(size, len(text) - at), text[at : at + size + self.width - 1]

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The chunk's matrix: best score by entry and exit."""
        found = np.full((self.width, self.width), NEVER)
        cuts = [m.start() for m in re.finditer(r"(?<=[^ ]) ", text[:size])]
        exits = range(min(self.width, len(text) - size + 1))
        if cuts:  # no piece crosses a cut, so both ends are independent
            middle = self.words(text[cuts[0] : cuts[-1]])[0]
            tails = [self.best(text[cuts[-1] : size + t], size - cuts[-1])[0] for t in exits]
            for e in range(min(self.width, cuts[0] + 1)):
                head = self.best(text[e : cuts[0]])[0]
                found[e, : len(tails)] = [max(head + middle + t, NEVER) if t > NEVER else NEVER for t in tails]
            return found
        for e in range(min(self.width, size + 1)):
            for t in exits:
                found[e, t] = self.best(text[e : size + t], size - e)[0]
        return found

    def decode(self, ids) -> str:
        """The text that was encoded: exact for every text."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@dataclass
class MergedPieces(Pieces):
    """The vocabulary of a BPE model, whose own merges make the ids.

    A "▁" in a text keeps its bytes, so that it comes back; the library takes it for a space.
    """

    model: SentencePieceProcessor | None = None

    def __post_init__(self) -> None:
        from sentencepiece.sentencepiece_model_pb2 import ModelProto  # can't be sent to executors with this class

        super().__post_init__()
        proto = ModelProto.FromString(self.model.serialized_model_proto())
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False  # words bring their spaces
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pairs = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}

    def words(self, text: str) -> tuple[int, list[int]]:
        """The ids of a text that starts where no piece crosses; merges have no score."""
        mark = [self.byte_ids[b] for b in "▁".encode()]
        first, *others = self.model.encode(text.split("▁"), num_threads=1)
        return 0, first + [i for ids in others for i in mark + ids]

    def each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = words.to_pylist()
        found = self.model.encode(words, num_threads=1)
        for i, word in enumerate(words):
            if "▁" in word:
                found[i] = self.words(word)[1]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, counts.sum()), np.cumsum(counts) - counts, counts

    def chunks(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """The text in chunks of ``size`` characters or more that no piece crosses."""
        start = 0
        while start < len(text):
            end = start + size
            while end < len(text) and text[end - 1 : end + 1] in self.pairs:
                end += 1
            yield len(text[start:end]), text[start:end]
            start = end


def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece model file with byte fallback.

    Unigram models hold log probabilities, BPE models whole numbers: the order of merges.
    """
    model = SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    merged = all(s == int(s) for s in scores.values())
    if not merged:
        scores = {i: s for i, s in scores.items() if s > -1e8}
    names = {i: model.id_to_piece(i).replace("▁", " ") for i in scores}
    parts = {p: i for i, p in names.items()}, {names[i]: round(s * 1e6) for i, s in scores.items()}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return MergedPieces(*parts, model=model) if merged else Pieces(*parts)


def scan(matrices: np.ndarray) -> list[int]:
    """The state at every boundary of the best path through all chunks, from 0 to 0."""
    prefix, step = matrices.copy(), 1
    while step < len(prefix):  # after each round, a prefix covers twice as many chunks
        longer = (prefix[:-step, :, :, None] + prefix[step:, None, :, :]).max(axis=2)
        prefix[step:] = np.maximum(longer, NEVER)
        step *= 2
    states = [0]
    for i in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(prefix[i - 1][0] + matrices[i][:, states[-1]])))
    return [0, *states[::-1]]


def shared_pieces(spark: SparkSession, pieces: Pieces) -> Callable[[], Pieces]:
    """A function for tasks that returns the vocabulary, which each worker loads once.

    The vocabulary (a few MB) is sent with its code, so executors need no copy of this package.
    """
    data = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(pieces)})

    def load() -> Pieces:
        if "pieces" not in data.value:
            data.value["pieces"] = pickle.loads(data.value["pickled"])
        return data.value["pieces"]

    return load


def encode_documents(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK) -> DataFrame:
    """``(doc_id, ids)`` per document; null and empty texts have no ids.  Rows may repeat."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = shared_pieces(spark, pieces)
    schema = docs.select("doc_id", F.array(F.lit(0)).alias("ids")).schema

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                spaced = pc.match_substring_regex(part["text"], "^ |  | $|^$")
                plain, other = part.filter(pc.invert(spaced)), part.filter(spaced)
                ids = [shared().words(" " + t)[1] if t else [] for t in other["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([other["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
                if plain.num_rows:
                    yield pa.RecordBatch.from_arrays([plain["doc_id"], shared().single_spaced(plain["text"])], ["doc_id", "ids"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for no, (size, text) in enumerate(shared().chunks(" " + row.text, chunk)):
                    yield pd.DataFrame({"row": [row.row], "no": [no], "size": [size], "text": [text]})

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "no": batch["no"], "matrix": [shared().transfer(t, n).tobytes() for t, n in zip(batch["text"], batch["size"])]})

    def boundaries(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("no")
        states = scan(np.stack([np.frombuffer(m, np.int64).reshape(shared().width, -1) for m in group["matrix"]]))
        return pd.DataFrame({"row": group["row"], "no": group["no"], "entry": states[:-1], "exit": states[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.array(shared().span(r.text, r.entry, r.size, r.exit)[1], np.int32) for r in batch.itertuples()]
            yield pd.DataFrame({"row": batch["row"], "no": batch["no"], "ids": ids})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.array(shared().words(t)[1], np.int32) for t in batch["text"]]
            yield pd.DataFrame({"row": batch["row"], "no": batch["no"], "ids": ids})

    giant = F.length("text") >= chunk
    path = new_run_dir(spark, "chunks")
    rows = docs.where(giant).withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.select("row", "text").mapInPandas(cut, "row long, no int, size int, text string").repartition("row", "no").write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    if isinstance(pieces, MergedPieces):
        traced = chunks.mapInPandas(merge, "row long, no int, ids array<int>")
    else:
        states = chunks.mapInPandas(matrices, "row long, no int, matrix binary").groupBy("row").applyInPandas(boundaries, "row long, no int, entry int, exit int")
        traced = chunks.join(states, ["row", "no"]).mapInPandas(trace, "row long, no int, ids array<int>")
    joined = traced.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    joined = rows.select("row", "doc_id").join(joined, "row").select("doc_id", F.flatten("parts.ids").alias("ids"))
    return docs.where(~giant).mapInArrow(whole, schema).unionByName(joined)


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""
    shared = shared_pieces(encoded.sparkSession, pieces)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield part.assign(text=[shared().decode(ids.tolist()) for ids in part["ids"]])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInPandas(run, encoded.withColumn("text", F.lit("")).schema)
