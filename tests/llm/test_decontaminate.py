import random
import re

from covisit.llm.decontaminate import clean_documents, contamination

DOCS, ITEMS = "doc_id long, text string, items string, version int", "item_id long, text string, words string"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def slow_contamination(docs, items, window=10):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, found = slow_words(text), set(), set()
        for item_id, item, *_ in items:
            passage = slow_words(item)
            n = min(window, len(passage))
            runs = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in runs:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["la", "É", "é", "Ab", "ab", "x9", "日本", "o", "K", "ΑΣ"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, line(30), "w") for i in range(12)] + [(20, "Ab, ab!", "w"), (21, "la la la", "w"), (22, "...", "w"), (23, None, "w"), (3, line(12), "w")]
    docs = [(i, line(20) + rng.choice(["; ", "\n"]) + items[i % 12][1][rng.randrange(9) :].lower() + " " + line(5), "v", 1) for i in range(60)]
    docs += [(70, None, "v", 1), (71, "", "v", 1), (72, "Ab ab", "v", 1), (3, line(40), "v", 1), docs[0], (None, items[0][1], "v", 1), (80, line(3000), "v", 1)]
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(slow_contamination(docs, items), key=str)


def test_every_shared_span_of_the_window_length_is_found(spark):
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(["lead"] * (i % 7) + words[i : i + 10] + ["tail"]), "", 0) for i in range(290)]
    docs.append((999, " ".join(words[5:14]), "", 0))  # one word short
    got = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(words), "")], ITEMS))
    assert {r.doc_id: r.n_hit for r in got.collect()} == {**{i: 10 for i in range(290)}, 999: 0}


def test_clean_documents_keep_their_columns(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage} then", "a", 1), (2, "clean", "b", 2), (None, None, "c", 3)], DOCS)
    kept = clean_documents(docs, spark.createDataFrame([(1, passage, "")], ITEMS))
    assert kept.columns == docs.columns and {r.version for r in kept.collect()} == {2, 3}
    assert clean_documents(docs, spark.createDataFrame([], ITEMS)).count() == 3
    assert clean_documents(docs.limit(0), spark.createDataFrame([(1, passage, "")], ITEMS)).count() == 0


def test_clean_texts_stay_beside_a_hit_with_the_same_id(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, passage, "", 1), (None, "clean", "", 2), (None, None, "", 3), (5, f"so {passage}", "", 4), (5, "clean", "", 5)]
    kept = clean_documents(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, passage, "")], ITEMS))
    assert sorted(r.version for r in kept.collect()) == [2, 3, 5]


def test_no_python_in_the_plan(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 1)], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    plan = contamination(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
