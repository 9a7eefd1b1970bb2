import random

from covisit.llm.line_dedup import without_repeated_lines

DOCS = "doc_id long, text string, line string, n_lines string"


def edits(a, b):
    """Edit distance by the textbook recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slow(docs, min_near=20):
    seen, out = [], {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in text.split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if not any(line == o or max(len(line), len(o)) >= min_near and abs(len(line) - len(o)) < 2 and edits(line, o) < 2 for o in seen):
                kept.append(line)
            seen.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def changed(rng, line):
    i, kind = rng.randrange(len(line)), rng.randrange(4)
    return line[:i] + ("", "xé"[rng.randrange(2)], "q" + line[i], "zz")[kind] + line[i + (kind != 2) :]


def test_equals_brute_force(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("ab é日") for _ in range(rng.choice([5, 18, 19, 20, 21, 40]))) for _ in range(25)]
    docs = []
    for i in range(80):
        lines = [rng.choice(base) for _ in range(3)] + [""]
        lines += [changed(rng, rng.choice(base)) for _ in range(3)]
        rng.shuffle(lines)
        docs.append((i, "\n".join(lines), "a", "b"))
    got = without_repeated_lines(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == slow(docs)


def test_nulls_blank_lines_and_repeated_rows(spark):
    docs = [(2, "x\n\ny", "", ""), (2, "x\n\ny", "", ""), (1, "y", "", ""), (3, None, "", ""), (4, "", "", ""), (None, "first\n", "", ""), (5, "first", "", "")]
    got = without_repeated_lines(spark.createDataFrame(docs, DOCS)).select("doc_id", "text", "n_lines", "n_removed").collect()
    want = [(2, "x\n", 2, 1), (2, "x\n", 2, 1), (1, "y", 1, 0), (3, None, 0, 0), (4, "", 0, 0), (None, "first\n", 1, 0), (5, "", 1, 1)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0
