import corpus_pipeline
from tests.llm.test_quality import texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, n_removed string, _gone int, _row int, others int, row int, doc string"


def test_every_stage_takes_effect_and_keeps_the_columns(spark, scratch):
    plain = texts(400, 3)
    passage = texts(2, 4)[1]
    good = {i: t for i, t in enumerate(plain) if i % 2}
    good[401] = good[1]  # an exact copy
    good[403] = f"{good[5]}\n{plain[7]}"  # its second line stands in an earlier document
    good[405] = f"{plain[9]} {passage}"
    good |= {i: t for i, t in enumerate(plain) if i % 2 == 0}
    extra = ("en", "s", 0, 1, "x", 2, 3, 4, 5, "d")
    rows = [(i, t, *extra) for i, t in good.items()] + [(None, None, *extra)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")], name
        assert all(tuple(r)[5:] == extra[3:] for r in found), name
        ids.append({r.doc_id for r in found})
    quality, lines, copies, clean = ids
    assert not any(i % 2 == 0 for i in quality if i is not None) and {401, 403, 405} <= quality
    assert 401 not in lines and 405 in copies and 405 not in clean and 1 in clean
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in encoded.collect()} == clean
