"""Executors need PySpark and the libraries the jobs use, but no copy of this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import functions as F
from covisit.llm import centroids, filter_audit, pieces, token_files, vector_dedup
from covisit.session import build_session

spark = build_session("local[2]", conf={{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}})
docs = spark.createDataFrame([(1, "a  b", "s"), (2, "word " * 20000, "s")], "doc_id long, text string, source string")
model = pieces.load_pieces({tokenizers!r} + "/piece_bpe_32k.model")
back = pieces.decode_documents(pieces.encode_documents(docs, model), model)
assert back.join(docs, ["doc_id", "text"]).count() == 2
token_files.write_token_files(docs, {folder!r} + "/tokens", {tokenizers!r} + "/word_bpe_49k.json", 1)
assert token_files.read_token_files(spark, {folder!r} + "/tokens").count() == 2
assert filter_audit.audit(filter_audit.failing_texts(docs), "ABCDE", []).count() == 600
vectors = spark.createDataFrame([(i, [float(i % 3 + 1)] * 64, 1) for i in range(6)], "vec_id long, embedding array<float>, label int")
assert centroids.clusters(centroids.packed_vectors(vectors, 256), F.col("vec_id"), 3, 2).count() == 6
assert vector_dedup.near_duplicate_vectors(vectors).where("n_links = 5").count() == 6
"""


def test_jobs_run_where_workers_cannot_import_the_package(tmp_path):
    script = SCRIPT.format(root=str(Path(__file__).parents[2]), tokenizers=os.environ["TOKENIZER_DIR"], folder=str(tmp_path))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
