"""Repeated lines across a corpus, copies with one changed character included.

Two lines are within one edit exactly if deleting one character from each, or from the
longer one, gives the same string.  Lines therefore meet on hashes of these variants
instead of being compared in pairs.  Of lines that meet, only the earliest is looked at,
so a group of any size costs one comparison for each member; the edit distance is then
checked on the text itself.

Lines that are one edit apart also agree in all but one of any number of parts, so only
lines that share a half with another, and then 15 of 16 parts, get variants at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covisit.llm.stored import stored
from covisit.shipping import ship_by_value

#: Shorter lines must be equal: one letter makes another word of them.
MIN_NEAR = 20
BASE = 0x9E3779B97F4A7C15
LINE, PLACE = ["h1", "h2"], ["doc_id", "version", "line_no"]

ship_by_value(__name__)


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, line_no, line, h1, h2)`` for every line that isn't blank."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(r"line rlike '\\S'").withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(2), "line")})


def outer_keys(line: str, parts: int) -> Column:
    """Hashes of a line without one of its ``parts``, each in turn.

    Two lines within one edit share at least one: that which leaves the edit out.
    """
    n, keys = F.length(line), []
    for m in (n, n - 1):  # the shorter line's length, if this one is as long or one longer
        cuts = [F.floor(m * i / parts).cast("int") for i in range(parts + 1)]
        for i in range(parts):
            tail = m - cuts[i + 1]
            keys.append(F.xxhash64(F.lit(i), m, F.substring(line, F.lit(1), cuts[i]), F.substring(line, n - tail + 1, tail)))
    return F.array(*keys)


def sharing_lines(lines: DataFrame, parts: int) -> DataFrame:
    """``(h1, h2)`` of the lines that share all but one of ``parts`` with another line."""
    keys = lines.select(*LINE, F.explode(outer_keys("line", parts)).alias("key"))
    shared = keys.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low < high").select("key")
    return keys.join(shared, "key", "left_semi").select(*LINE).distinct()


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def variants(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys on which lines meet, and their kinds.

    Kind 0 is the line itself; 1 the line without one character, to meet a kind 0; 2 the
    same with the character's place, which lines of equal length meet on.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(codes)
    powers = np.full(n, BASE, np.uint64)
    powers[:1] = 1
    mixed = (codes + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(29)) * np.cumprod(powers))])
    without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_inverse(BASE))
    placed = (without ^ without >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + np.arange(1, n + 1, dtype=np.uint64)
    return np.concatenate([sums[-1:], without, placed]).view(np.int64), np.repeat(np.array([0, 1, 2], np.int8), [1, n, n])


def _variant_rows(lines: DataFrame) -> DataFrame:
    """``(h1, h2, key, kind)`` for every variant of every line."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                found = [variants(line) for line in part["line"]]
                sizes = [len(keys) for keys, _ in found]
                yield pd.DataFrame({"h1": np.repeat(part["h1"].to_numpy(), sizes), "h2": np.repeat(part["h2"].to_numpy(), sizes), "key": np.concatenate([k for k, _ in found]), "kind": np.concatenate([k for _, k in found])})

    return lines.select(*LINE, "line").mapInPandas(run, "h1 long, h2 long, key long, kind byte")


def near_repeats(lines: DataFrame, min_near: int = MIN_NEAR) -> DataFrame:
    """``(h1, h2)`` of the lines that have an earlier line within one edit."""
    long = lines.where(F.length("line") >= min_near - 1)
    place = F.struct(*PLACE)
    texts = stored(long.join(sharing_lines(long, 2), LINE).groupBy(*LINE).agg(F.min(place).alias("first"), F.min("line").alias("line")), "lines")
    close = texts.join(sharing_lines(texts, 16), LINE, "left_semi")

    keys = _variant_rows(close)
    meeting = keys.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low < high").select("key")
    rows = keys.join(meeting, "key", "left_semi").join(texts.select(*LINE, "first"), LINE)
    seen = F.struct("first", *LINE)
    heads = rows.groupBy("key").agg(
        F.min(F.when(F.col("kind") != 1, seen)).alias("head"), F.min(F.when(F.col("kind") == 1, seen)).alias("longer")
    )
    other = F.when(F.col("kind") == 0, F.col("longer")).otherwise(F.col("head"))
    pairs = rows.join(heads, "key").withColumn("other", other).where("other.first < first")
    pairs = pairs.select(*LINE, F.col("other.h1").alias("o1"), F.col("other.h2").alias("o2")).distinct()
    pairs = pairs.join(texts.select(*LINE, "line"), LINE)
    pairs = pairs.join(texts.select(F.col("h1").alias("o1"), F.col("h2").alias("o2"), F.col("line").alias("earlier")), ["o1", "o2"])
    checked = pairs.where((F.levenshtein("line", "earlier", 1) >= 0) & (F.greatest(F.length("line"), F.length("earlier")) >= min_near))
    return checked.select(*LINE).distinct()


def without_repeated_lines(docs: DataFrame, min_near: int = MIN_NEAR) -> DataFrame:
    """``docs`` with ``text`` reduced to lines not seen earlier, and ``n_lines``, ``n_removed``.

    A line goes if an equal line, or one within one edit where the longer has ``min_near``
    characters, stands earlier: in a smaller ``doc_id`` (null first) or higher up.  It goes
    also if that earlier line itself goes.  Blank lines stay and aren't counted, null texts stay null.
    Identical rows are one document: what goes from one goes from all.
    """
    lines = document_lines(docs)
    place = F.struct(*PLACE)
    repeats = lines.groupBy(*LINE).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select(*LINE, "first")
    gone = lines.select(*PLACE, *LINE).join(repeats, LINE).where(place > F.col("first")).select(*PLACE)
    near = lines.select(*PLACE, *LINE).join(near_repeats(lines, min_near), LINE).select(*PLACE)
    gone = gone.unionByName(near).groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("gone"))

    same = F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64("d.text") == F.col("g.version"))
    found = docs.alias("d").join(gone.alias("g"), same, "left").select("d.*", F.col("g.gone").alias("_gone"))
    found = found.withColumn("_lines", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    counts = {"n_lines": F.coalesce(F.size(F.filter("_lines", lambda x: x.rlike(r"\S"))), F.lit(0)), "n_removed": F.coalesce(F.size("_gone"), F.lit(0))}
    found = found.withColumns({"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text), **{k: F.greatest(v, F.lit(0)).cast("long") for k, v in counts.items()}})
    return found.drop("_lines", "_gone")
