import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from covisit.llm.token_files import pack, read_token_files, unpack, write_token_files

DOCS = "doc_id long, text string, start string, words int"


def test_ids_of_every_width_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 59, 1000):
        for bits in (0, 1, 7, 15, 16, 33, 60, 61, 64):
            ids = rng.integers(0, 1 << bits, n, dtype=np.uint64, endpoint=bits < 64) if bits < 64 else rng.integers(0, (1 << 64) - 1, n, dtype=np.uint64)
            ids[rng.random(n) < 0.3] = 0
            ids[n // 2 : n // 2 + 200] >>= np.uint64(min(bits, 40))
            assert (unpack(pack(ids), n) == ids).all(), (n, bits)
    assert len(pack(np.zeros(1200, int))) == 80 and len(pack(np.full(40, 1000))) == 56


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch, tokenizer_file):
    odd = ["It's 'so', DON'T! a.b.c... É́tre ΑΣ. İx KK ß <|endoftext|> <|endoftext|>. x", "a b c\n\n\td.\re,  f", "  lead", "é. é. ok!! ###", "日本語。 x2 ¼ ª. 1.5,", "", None, "word " * 5000, "q" * 3000]
    rows = [((i * 7) % 40, odd[i % len(odd)], "s", 1) for i in range(40)] + [(3, odd[0], "s", 1), (None, "null id", "s", 1)]
    write_token_files(spark.createDataFrame(rows, DOCS), scratch, tokenizer_file, 1)
    found = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(tokenizer_file).encode
    start = 0
    for r, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)


def test_empty_table(spark, scratch, tokenizer_file):
    write_token_files(spark.createDataFrame([], DOCS), scratch, tokenizer_file, 1)
    assert read_token_files(spark, scratch).count() == 0
