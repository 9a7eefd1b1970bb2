import math
import os
import random

import pyarrow as pa
import pytest

from sentencepiece import SentencePieceProcessor

from covisit.llm.pieces import Pieces, decode_documents, encode_documents, load_pieces

DOCS = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module", params=["merges", "scores"])
def model(request, model_file):
    found = load_pieces(model_file)
    if request.param == "merges":
        return found
    # The same pieces as a unigram model, with made-up log probabilities.
    return Pieces(found.ids, {p: round(-1e6 * math.log(2.7 - s / 1e6)) - 2_340_000 for p, s in found.scores.items()}, found.byte_ids)


def score(pieces, text):
    """Total score by plain recursion over all segmentations of a short text."""
    best = {len(text): 0}
    for i in range(len(text) - 1, -1, -1):
        options = [pieces.scores[text[i:j]] + best[j] for j in range(i + 1, len(text) + 1) if text[i:j] in pieces.scores]
        best[i] = max(options + ([] if text[i] in pieces.scores else [pieces.unknown + best[i + 1]]))
    return best[0]


def total(pieces, ids):
    out, names = 0, {i: p for p, i in pieces.ids.items()}
    for i in ids:
        out += pieces.scores[names[i]] if i in names else 0
    return out


def texts(rng):
    letters = "ab  éß日\n\t.,▁the"
    return ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 15, 16, 17, 40, 300]))) for _ in range(60)] + ["a" * 500, " " * 100, "x", "▁", "the end " * 90]


@pytest.mark.parametrize("chunk", [20, 64, 1 << 16])
def test_every_text_comes_back_with_the_best_score(spark, model, chunk):
    rows = [(i, t, "x") for i, t in enumerate(texts(random.Random(6)))] + [(3, "again", "x"), (None, "no id " * 20, "x"), (500, None, "x"), (501, "", "x")]
    found = decode_documents(encode_documents(spark.createDataFrame(rows, DOCS), model, chunk), model).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    for r in found:
        if r.text:
            want = model.words(" " + r.text)[1]
            assert total(model, r.ids) == total(model, want) and sum(i in model.byte_ids for i in r.ids) == sum(i in model.byte_ids for i in want)
        else:
            assert r.ids == []


@pytest.mark.parametrize("chunk", [20, 1 << 16])
def test_ids_are_the_library_s(spark, model_file, data_root, chunk):
    rows = [(i, t.replace("▁", "_"), "x") for i, t in enumerate(texts(random.Random(9)))] + [(900, "a thin thing, within 1234 things", "x")]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()
    rows += [(1000 + i, d.text, "x") for i, d in enumerate(docs) if d.text and "▁" not in d.text]
    library = SentencePieceProcessor(model_file=model_file)
    found = encode_documents(spark.createDataFrame(rows, DOCS), load_pieces(model_file), chunk).collect()
    assert {r.doc_id: r.ids for r in found} == {i: library.encode(t) for i, t, _ in rows}


def test_best_score_equals_brute_force():
    rng = random.Random(7)
    names = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 5))): -rng.randrange(10**6) for _ in range(20)} | {"a": -900_000, " ": -5, " a": -70_000}
    pieces = Pieces({p: 300 + i for i, p in enumerate(names)}, names, list(range(256)))
    for _ in range(200):
        text = " " + "".join(rng.choice("aab c") for _ in range(12))
        assert pieces.words(text)[0] == score(pieces, text)


def test_empty_table(spark, model):
    assert encode_documents(spark.createDataFrame([], DOCS), model).count() == 0


def test_words_side_by_side_equal_one_by_one(model):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("theanrsiouéß日▁\n'\U0001f9ff") for _ in range(rng.choice([1, 3, 8, 12, 40])))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(100)]
    assert model.single_spaced(pa.array(texts)[3:]).to_pylist() == [model.words(" " + t)[1] for t in texts[3:]]
