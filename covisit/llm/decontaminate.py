"""Benchmark passages in training documents, found by winnowing.

Of every ``window`` consecutive words, the smallest hash of its ``gram``-word runs is the
window's fingerprint.  Equal windows have equal fingerprints, so joining the documents'
fingerprints with the benchmark's finds every shared span of ``window`` words or more,
while a text sends about a third as many fingerprints as it has words.  Hits are then
extended: the windows behind a shared fingerprint are compared word for word.

Everything is built-in functions.  Documents reach the second step only if they share a
fingerprint, and only with the windows that do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.url_filter import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW, GRAM = 10, 5


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def exact_words(text: str) -> Column:
    """The words with A-Z lower-cased, as passages are compared."""
    return words(F.translate(text, UPPER, LOWER))


def word_hashes(text: str) -> Column:
    """A hash of each word.  It ignores all case, which is faster and at most adds candidates."""
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position (of those left, near the end)."""
    return F.transform(hashes, lambda h, i: F.xxhash64(F.lit(size), h, *(F.get(hashes, i + j) for j in range(1, size))))


def window_minima(grams: Column, count: int) -> Column:
    """The smallest of ``count`` hashes from each position."""
    return F.transform(grams, lambda h, i: F.least(h, *(F.get(grams, i + j) for j in range(1, count))))


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _shared_spans(length: int) -> Column:
    """``(start, n)`` of the windows of this length whose fingerprint is among ``shared``."""
    spans = F.transform(f"w{length}", lambda h, i: F.when(F.array_contains("shared", h), F.struct(i.alias("start"), F.lit(length).alias("n"))))
    return F.filter(spans, lambda x: x.isNotNull())


def _with_windows(df: DataFrame, lengths: list[int], window: int, gram: int) -> DataFrame:
    """Replaces ``hashes`` by ``w<length>``: the fingerprint of the window at each position.

    Windows shorter than ``window`` are whole short items; their fingerprint is the hash of
    all their words.
    """
    fits = lambda array, n: F.slice(array, 1, F.greatest(F.size("hashes") - (n - 1), F.lit(0)))
    df = df.withColumn("_grams", gram_hashes(F.col("hashes"), gram))
    df = df.withColumn(f"w{window}", fits(window_minima(F.col("_grams"), window - gram + 1), window))
    return df.withColumns({f"w{n}": fits(gram_hashes(F.col("hashes"), n), n) for n in lengths if n < window}).drop("hashes", "_grams")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> tuple[DataFrame, list[int]]:
    """``(passage, fingerprint, items)`` for every distinct window, and the window lengths in use."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), exact_words("text").alias("words"), word_hashes("text").alias("hashes")).where(
        "size(words) > 0 and item is not null"
    )
    short = items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct()
    lengths = sorted({window, *(r.n for r in short.collect())})  # at most `window` numbers
    parts = []
    for n in lengths:
        own = items.where(F.size("words") >= n if n == window else F.size("words") == n)
        own = _with_windows(own, [n], window, gram)
        parts.append(own.select("item", "words", F.posexplode(F.filter(f"w{n}", lambda h: h.isNotNull())).alias("start", "fingerprint"), F.lit(n).alias("n")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.select("item", "fingerprint", _passage(F.col("start"), F.col("n")).alias("passage"))
    return found.groupBy("passage", "fingerprint").agg(F.collect_set("item").alias("items")), lengths


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items`` (item ids as sorted strings).

    A word is hit if it lies in an occurrence of any ``window`` consecutive words of an
    item; an item with fewer words counts as one window.  Null and empty texts have no
    words, items without an id or words are ignored, and an empty benchmark hits nothing.
    Every row of ``docs`` gives a row, also where ids repeat or are null.
    """
    return _contamination(docs, benchmark, window, gram).drop("version")


def _contamination(docs: DataFrame, benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """``contamination`` with the hash of each text as ``version``."""
    passages, lengths = benchmark_windows(benchmark.select("item_id", "text"), window, gram)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))  # ids may repeat with other texts
    keys = ["doc_id", "version"]

    prints = _with_windows(docs.select(*keys, word_hashes("text").alias("hashes")), lengths, window, gram)
    prints = prints.select(*keys, F.explode(F.array_distinct(F.concat(*(f"w{n}" for n in lengths)))).alias("fingerprint"))
    shared = prints.join(passages.select("fingerprint").distinct(), "fingerprint", "left_semi")
    suspects = shared.groupBy(*keys).agg(F.collect_set("fingerprint").alias("shared"))

    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.version") == F.col(f"{b}.version"))
    texts = docs.alias("d").join(suspects.alias("s"), same("d", "s")).select("d.*", "shared")
    texts = texts.select(*keys, "shared", exact_words("text").alias("words"), word_hashes("text").alias("hashes"))
    seen = _with_windows(texts, lengths, window, gram)
    spans = F.concat(*(_shared_spans(n) for n in lengths))
    passage = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["n"].alias("n"), _passage(x["start"], x["n"]).alias("passage")))
    hits = seen.select(*keys, F.inline(passage)).join(passages.select("passage", "items"), "passage")
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["end"], x["start"] + x["n"]).alias("end"),
            (acc["n"] + F.greatest(x["start"] + x["n"] - F.greatest(acc["end"], x["start"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    found = hits.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "n")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    found = found.select(*keys, covered.alias("n_hit"), "items")
    counts = docs.select(*keys, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counts.alias("d").join(found.alias("f"), same("d", "f"), "left").select(
        "d.doc_id", "d.version", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns kept.

    Other texts with the same ``doc_id``, or also without one, stay.
    """
    hit = _contamination(docs, benchmark, window, gram).where("n_hit > 0").select("doc_id", "version").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.version"))
    return docs.alias("d").join(hit.alias("h"), same, "left_anti")
