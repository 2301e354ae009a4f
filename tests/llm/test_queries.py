"""The ready-made jobs, column by column, against libraries and plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepath.llm import queries
from tests.llm.test_operators import without_repeats_by_hand


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(20)
    passage = "a passage that many documents share \xa0 word for word, " * 3
    words = ["Word", "naïve", "42", "don't", "\xa0", "\n", "<|endoftext|>", "中文", passage]
    return [None, "", "long " * 3000] + [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(60)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i * 3, text, "en") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(frame) -> list[tuple]:
    return sorted(tuple(row) for row in frame.collect())


def test_token_jobs(spark, folder, texts):
    def ids(name: str) -> list[list[int]]:
        library = Tokenizer.from_file(queries.tokenizer_path(name))
        return [library.encode(text or "", add_special_tokens=False).ids for text in texts]

    library = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    assert rows_of(queries.token_round_trip(spark, folder)) == [
        (i * 3, len(x), digest(",".join(map(str, x)).encode()), digest(library.decode(x, skip_special_tokens=False).encode()))
        for i, x in enumerate(ids("byte_bpe_50k.json"))]
    words = ids("word_bpe_49k.json")
    assert rows_of(queries.document_token_counts(spark, folder)) == [
        (i * 3, len((text or "").encode()), len(x), len(x) > 2048) for i, (text, x) in enumerate(zip(texts, words))]
    starts = np.cumsum([0, *(len(x) + 1 for x in words)]).tolist()
    assert rows_of(queries.document_token_files(spark, folder)) == [
        (i * 3, starts[i], len(x) + 1, zlib.crc32(np.array([*x, 1], "<u4").tobytes())) for i, x in enumerate(words)]


def test_repeated_passages(spark, folder, texts):
    data = [(text or "").encode() for text in texts]
    got = rows_of(queries.documents_without_repeats(spark, folder))
    assert [(r[0], r[1], r[2], r[4]) for r in got] == [
        (i * 3, len(text), len(text) - len(kept), digest(kept))
        for i, (text, kept) in enumerate(zip(data, without_repeats_by_hand(data)))]
