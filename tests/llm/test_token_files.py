"""Token files: exact round trips, single documents, and damage. All texts are made up for the tests."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from carepath.llm import token_files
from carepath.llm.tables import written
from carepath.llm.token_files import TokenFile, read_token_files, write_token_file, write_token_files
from carepath.session import scratch_path


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_in_order(spark):
    rng = random.Random(1)
    parts = ["Word", "a", " ", " ", "\xa0", "\n", "É́", "́", "9", "<|endoftext|>", "İ", "ΣΑΣ", "中", "'S"]
    texts = [None, "", " ", "word " * 20_000] + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(800)]
    rows = [(i * 7 % 1009, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (7, "second text under an id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    files = written(write_token_files(docs, tokenizer(), scratch_path(spark, "test-ids"), end_id=1), "test-files")
    got = read_token_files(files).collect()
    library = Tokenizer.from_file(tokenizer())
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = [library.encode(text or "", add_special_tokens=False).ids + [1] for _, text, _ in order]
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == [r[0] for r in order]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *map(len, want)])[:-1].tolist()
    assert files.agg({"documents": "sum"}).first()[0] == len(rows)


def test_only_the_wanted_document_is_unpacked(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)  # so that a document needs several frames
    ids = {i: np.arange(i * 5, dtype="<u4") for i in range(40)}
    file = io.BytesIO()
    assert write_token_file(file, ((i, x.tobytes()) for i, x in ids.items())) == (40, sum(map(len, ids.values())))
    tokens = TokenFile(file)
    read = []
    monkeypatch.setattr(tokens, "_frame", lambda n, real=tokens._frame: (read.append(n), real(n))[1])
    assert tokens.find(33)[0].tolist() == ids[33].tolist() and len(read) == -(-33 * 5 * 4 // 64)
    assert tokens.find(99) == [] and tokens.find(0)[0].tolist() == []
    # Any Zstandard reader can unpack the ids, too.
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.getvalue()), read_across_frames=True).read()
    assert plain.startswith(b"".join(x.tobytes() for x in ids.values()))


def test_damage_is_noticed():
    file = io.BytesIO()
    write_token_file(file, [(1, bytes(range(256)) * 4), (2, b"abcd")])
    data = bytearray(file.getvalue())
    data[20] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(io.BytesIO(bytes(data))).find(1)
    assert len(TokenFile(io.BytesIO(bytes(data))).find(2)) == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = written(write_token_files(docs, tokenizer(), scratch_path(spark, "test-ids")), "test-files")
    assert files.count() == 0 and read_token_files(files).count() == 0
