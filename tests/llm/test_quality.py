import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from covisit.llm.quality import good_documents, isotonic, quality_scores

DOCS = "doc_id long, text string, version string, score int"


def texts(n, seed):
    """Made-up texts: plain sentences, and every other one a jumble of signs and repeats."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("mor", "tal", "ven", "sil", "kar") for b in ("en", "a", "ing", "os", "ere", "um")]
    out = []
    for i in range(n):
        if i % 2:
            out.append(". ".join(" ".join(rng.choices(words, k=rng.randint(6, 14))).capitalize() for _ in range(8)) + ".")
        else:
            out.append(" ".join(rng.choice(["$$$", "CLICK", "###", "buy", "!!!", "0x9"]) for _ in range(rng.randint(20, 90))))
    return out


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, t, "v", 0) for i, t in enumerate(texts(600, 1))]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, label int")


def test_unseen_texts_are_told_apart(labelled):
    docs, labels = labelled
    scores = quality_scores(docs, labels.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores]) > 0.95
    assert all(0 <= r.score <= 1 for r in scores)


def test_labels_of_other_documents_teach_nothing(labelled):
    docs, labels = labelled
    known = labels.where("doc_id < 300")
    strange = known.unionAll(labels.selectExpr("doc_id + 10000", "1 - label")).unionAll(labels.selectExpr("doc_id", "cast(null as int)"))
    scores = [{r.doc_id: r.score for r in quality_scores(docs, l).collect()} for l in (known, strange)]
    assert scores[0] == pytest.approx(scores[1])


def test_one_label_or_none(labelled):
    docs, labels = labelled
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert {round(r.score, 6) for r in quality_scores(docs, labels.where("label = 1")).collect()} == {1.0}
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_isotonic_rates_are_the_closest_non_decreasing_ones():
    assert isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]
    assert isotonic(np.array([3.0, 0.0]), np.array([3.0, 1.0])).tolist() == [0.75, 0.75]


def test_only_poor_texts_go_where_ids_are_null_or_repeated(spark, labelled):
    docs, labels = labelled
    poor, good = texts(2, 9)
    odd = [(None, good, "g", 1), (None, poor, "p", 2), (None, None, "p", 3), (7, poor, "p", 4), (7, good, "g", 5), (7, good, "g", 5)]
    left = good_documents(docs.unionAll(spark.createDataFrame(odd, DOCS)), labels)
    assert left.columns == docs.columns
    assert sorted(r.score for r in left.where(F.col("score") > 0).collect() if r.version == "g") == [1, 5, 5]
    assert not left.where("version = 'p' and text is not null").count()
