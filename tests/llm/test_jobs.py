"""The ready-made corpus jobs on a small invented corpus, against plain Python versions of their results."""

import hashlib
import os
import re
import struct
import zlib
from itertools import accumulate

import pytest
import xxhash

from covisit.llm import jobs
from covisit.session import new_run_dir

WORDS = r"[^\x20\x09-\x0D]+"
PASSAGE = " ".join(f"w{n}" for n in range(30))
# Addresses and numbers are made up for the test.
PRIVATE = "é a.b@c.de x@y 10.0.0.1 300.1.1.1 card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +49 (30) 1234567 or +1 2"
TEXTS = [
    None, "", " \t\n", "one two", "One TWO", PASSAGE, f"before {PASSAGE} after", f"{PASSAGE} {PASSAGE}", PRIVATE, PRIVATE,
    "no " * 45, "ends with a hard space and 漢字 and ß", PASSAGE.upper() + " end", " ".join(f"w{n}" for n in range(5, 24)), "x" * 5000,
    "10.0.0.1 4111 1111 1111 1111",
]
ITEMS = [("q2", " ".join(f"w{n}" for n in range(8, 20))), ("q10", "one two"), ("q3", "never seen in any of the texts at all, not once"), ("q4", None)]


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_run_dir(spark, "corpus-jobs")
    docs = [(n * 3, text, "s") for n, text in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


DOCS = {n * 3: text or "" for n, text in enumerate(TEXTS)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def result(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_repeated_passages(spark, tables):
    seen, want = set(), []
    for doc, text in DOCS.items():
        words = re.findall(WORDS, text)
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        want.append((doc, len(words), len(gone), sha(" ".join(w for n, w in enumerate(words) if n not in gone))))
    assert sum(row[2] for row in want) > 60
    assert result(jobs.documents_without_repeats(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def private_spans(text):
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda f: 14 <= len(digits(f)) <= 19 and luhn(digits(f))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda f: 10 <= len(digits(f)) <= 15),
    }
    found = [(m.start(), n, kind, m.end()) for n, (kind, (rule, ok)) in enumerate(kinds.items()) for m in re.finditer(rule, text) if ok(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data(spark, tables):
    want = []
    for doc, text in DOCS.items():
        spans = private_spans(text)
        want.append((doc, *(sum(s.startswith(k) for s in spans) for k in ("email", "ip", "card", "phone")), sha(",".join(spans))))
    assert want[8][1:5] == (1, 1, 1, 1)
    found = jobs.personal_data_spans(spark, tables)
    assert result(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want
    spans = dict(result(found, "doc_id", "spans"))
    assert all(set(private_spans(text)) <= set(spans[doc].split(",")) for doc, text in DOCS.items())


def test_token_files(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in DOCS.values()]
    starts = accumulate(map(len, ids), initial=0)
    want = [(doc, start, len(i), zlib.crc32(struct.pack(f"<{len(i)}I", *i))) for doc, start, i in zip(DOCS, starts, ids)]
    assert result(jobs.document_tokens(spark, tables), "doc_id", "start", "n_tokens", "ids_crc32") == want


def fingerprint(text):
    words = re.findall(WORDS, lower(text))
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, tables):
    prints = {doc: fingerprint(text) for doc, text in DOCS.items()}
    group = {doc: doc for doc in DOCS}
    for _ in DOCS:
        group = {a: min(group[b] for b in DOCS if (prints[a] ^ prints[b]).bit_count() <= 4) for a in DOCS}
    want = [(doc, f"{prints[doc]:016x}", group[doc]) for doc in DOCS]
    assert result(jobs.near_duplicate_groups(spark, tables), "doc_id", "fingerprint", "component_id") == want


def test_benchmark_overlap(spark, tables):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item, text in ITEMS:
        words = split(text)
        for start in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[start : start + 10]), set()).add(item)
    want = []
    for doc, text in DOCS.items():
        words, hit, items = split(text), set(), set()
        for window, named in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start : start + len(window)]) == window:
                    hit |= set(range(start, start + len(window)))
                    items |= named
        want.append((doc, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert sum(row[5] for row in want) >= 5
    assert result(jobs.benchmark_overlap(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
