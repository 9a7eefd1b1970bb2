"""Token ids of a corpus in compact files: Simple-8b words, documents in id order.

A 64-bit word holds a 4-bit selector and as many ids as fit at the width it names, so
small ids take few bits and decoding is a handful of array operations.  Files hold blocks
of whole documents; each block says where its documents start, and can be read alone.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.shipping import ship_by_value

#: Ids in a word and bits for each, by selector.  Selector 0: the next word is one id as it is.
LAYOUT = [(1, 64), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers: about 100 MB.
KNOWN_WORDS = 500_000
#: Texts encoded together, in bytes.
SLICE_BYTES = 8_000_000
#: Signs at the end of a word: the same ids as on their own, and the word is met more often without.
#: Not >, which ends special tokens.
SIGNS = r"(\p{L})([!-&(-/:-=?@\[-`{-~]+)\s"
BLOCKS = "part int, block int, doc_ids array<long>, lengths array<long>, words binary"

ship_by_value(__name__)


def pack(ids: np.ndarray) -> bytes:
    """Simple-8b words of any unsigned 64-bit ids; the last word may be padded with zeros."""
    n = len(ids)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(LAYOUT[1][0], np.uint64)])
    selector, at, top = np.zeros(n, np.uint8), np.arange(n), int(ids.max())
    for s in range(len(LAYOUT) - 1, 0, -1):  # where a selector doesn't fit, denser ones don't either
        count, bits = LAYOUT[s]
        if top >> bits:
            wide = np.zeros(len(ids) + 1, np.int32)
            np.cumsum(ids >= np.uint64(1 << bits), out=wide[1:])
            at = at[wide[at + count] == wide[at]]
        if not len(at):
            break
        selector[at] = s
    counts = np.array([c for c, _ in LAYOUT])[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += counts[i]
    starts = np.array(starts, np.int64)
    kinds = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(kinds == 0) - (kinds == 0)  # an escape takes two words
    words = np.zeros(len(starts) + int((kinds == 0).sum()), "<u8")
    for s in np.unique(kinds):
        count, bits = LAYOUT[s]
        own = kinds == s
        if s == 0:
            words[place[own] + 1] = ids[starts[own]]
            continue
        word = np.full(int(own.sum()), int(s) << 60, np.uint64)
        for j in range(count if bits else 0):
            word |= ids[starts[own] + j] << np.uint64(j * bits)
        words[place[own]] = word
    return words.tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids that ``pack`` wrote."""
    words = np.frombuffer(data, "<u8")
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(kinds == 0):  # rare: ids of over 60 bits
        raw[i + 1 : i + 2] = not raw[i]
    kinds[raw] = -1
    starts = np.concatenate([[0], np.cumsum(np.where(raw, 0, np.array([c for c, _ in LAYOUT])[kinds]))])
    ids = np.zeros(max(int(starts[-1]), n), np.uint64)
    for s in np.unique(kinds[~raw]):
        count, bits = LAYOUT[s]
        own = np.flatnonzero(kinds == s)
        if s == 0:
            ids[starts[own]] = words[own + 1]
        for j in range(count if 0 < bits < 64 else 0):
            ids[starts[own] + j] = words[own] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    return ids[:n]


class WordEncoder:
    """Encodes words; the tokenizer must not join text across white space nor split runs of letters.

    Words of common Latin letters go straight to the tokenizer's merge model, with the
    letters as its own first steps turn them out.  All others take those steps themselves.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.letters, self.known = tokenizer, {}, {}
        for c in filter(str.isalpha, map(chr, range(0x250))):
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c)) if tokenizer.normalizer else []
            if len(pieces) == 1:
                self.letters[ord(c)] = pieces[0][0]
        self.plain = frozenset(map(chr, self.letters))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, merge = self.known, self.tokenizer.model.tokenize
        new = [w for w in words if w not in known]
        plain, odd = [], []
        for word in new:
            (plain if self.plain.issuperset(word) else odd).append(word)
        for word in plain:
            known[word] = array("I", [t.id for t in merge(word.translate(self.letters))]).tobytes()
        for start in range(0, len(odd), 2000):
            part = odd[start : start + 2000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        ids = [known[w] for w in words]
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def encode_texts(texts: pa.Array, encode: WordEncoder, end_id: int, block_ids: int = BLOCK_IDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first one's place, all ids with end ids, and each text's length.

    Each distinct word is encoded once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pc.replace_substring_regex(texts, SIGNS, r"\1 \2 ")
    split = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(split).dictionary_encode()
    pool, sizes = encode(words.dictionary.to_pylist())
    first, word, offsets = np.cumsum(sizes) - sizes, words.indices.to_numpy(), split.offsets.to_numpy()
    lengths = np.diff(np.concatenate([[0], np.cumsum(sizes[word])])[offsets]) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // block_ids, prepend=0)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
        if a < b:
            own = word[offsets[a] : offsets[b]]
            each = sizes[own]
            ends = np.cumsum(each)
            ids = pool[np.arange(each.sum()) + np.repeat(first[own] - ends + each, each)]
            yield int(a), np.insert(ids, np.cumsum(lengths[a:b] - 1), end_id), lengths[a:b]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in parts with about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(part)]):
            yield batch.slice(a, b - a)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes every document's ids and an ``end_id``, in ascending order of ``doc_id``.

    Null texts are empty.  Null ids come first; documents with equal ids are ordered by text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # A vocabulary of a few MB.  Each worker adds its encoder, which then serves all its tasks.
        model = docs.sparkSession.sparkContext.broadcast({"vocabulary": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        if "encoder" not in model.value:
            model.value["encoder"] = WordEncoder(Tokenizer.from_str(model.value["vocabulary"]))
        encode, part, block = model.value["encoder"], TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            for at, ids, lengths in encode_texts(batch["text"], encode, end_id):
                row = [part, block, batch["doc_id"][at : at + len(lengths)].to_pylist(), lengths, pack(ids)]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)
                block += 1

    names = ["part", "block", "doc_ids", "lengths", "words"]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.select("part", "block", inside.alias("inside")).join(before, "part")
    starts = starts.select("part", "block", (F.col("before") + F.col("inside")).alias("first"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths)
                ends = np.cumsum(lengths)
                data = unpack(row.words, int(ends[-1])).astype("<u4").tobytes()
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.first + ends - lengths, "n_tokens": lengths, "ids": ids})

    return blocks.join(starts, ["part", "block"]).mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
