"""Ready-made jobs over pages, vectors and labels, column by column against plain versions. All rows are made up."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carepath.llm import queries
from tests.llm.test_centroids import clusters_by_hand
from tests.llm.test_operators import components_by_hand


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(31)
    shops = [f"http://{rng.choice(['deal', 'cheap', 'win'])}{i}.example.net/buy/{rng.randint(1, 99)}?offer=1" for i in range(120)]
    wikis = [f"https://w{i}.pages.org/fr/article/{rng.choice(['rain', 'river', 'stone'])}-{i}" for i in range(120)]
    others = [f"http://cheap{i}.shop/buy/{i}?offer=1" for i in range(20)] + [f"https://x{i}.edu/article/river-{i}" for i in range(20)]
    fixed = [None, "", "no scheme", "HTTP://Example.NET/en/A", "http://example.com/de/x#f", "http://myexample.com/de/", "a://b.org/fr"]
    urls = fixed + shops + wikis + others + shops[:3]
    html = [None, "", "<p>é</p>"] + [f"<p>{rng.randint(0, 40)}</p>" for _ in urls[3:]]
    return [(i * 2 + 1, url, page) for i, (url, page) in enumerate(zip(urls, html))]


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def url_scores(ruled: list[tuple[str, str | None]], order: int = 4) -> dict[str, float]:
    """Mean log-likelihood difference per character, from counts kept in dictionaries."""
    counts = {"allow": defaultdict(Counter), "block": defaultdict(Counter)}
    for url, verdict in ruled:
        if verdict and not held_out(url):
            text = "\x02" * order + url
            for i in range(order, len(text)):
                for n in range(order + 1):
                    counts[verdict][text[i - n:i]][text[i]] += 1

    def chance(seen: dict, text: str, i: int) -> float:
        p = 1 / 256
        for n in range(order + 1):
            after = seen.get(text[i - n:i])
            if after:
                p = (after[text[i]] + len(after) * p) / (after.total() + len(after))
        return p
    scores = {}
    for url, _ in ruled:
        text = "\x02" * order + url
        ratios = [math.log(chance(counts["allow"], text, i) / chance(counts["block"], text, i)) for i in range(order, len(text))]
        scores[url] = sum(ratios) / len(url)
    return scores


def held_out(url: str) -> bool:
    signed = int(np.uint64(xxhash.xxh64_intdigest(url.encode(), 42)).astype(np.int64))
    return signed % 5 == 0


def test_url_verdicts_and_scores(spark, folder, pages):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    want = {}
    for page, url, _ in pages:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want[page] = host, path, max(fitting, key=len, default=None)
    got = {r.page_id: r for r in queries.page_url_verdicts(spark, folder).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == want and len(got) == len(pages)
    scores = url_scores([(url, rules.get(want[i][2])) for i, url, _ in pages if url])
    for page, url, _ in pages:
        assert got[page].score == pytest.approx(scores.get(url, 0.0), abs=1e-9)
        if want[page][2]:
            assert got[page].verdict == rules[want[page][2]]
        elif url and "/buy/" in url or url and "/article/" in url:
            assert got[page].verdict == ("block" if "/buy/" in url else "allow")


def test_archive_records(spark, folder, pages):
    data = {i: (html or "").encode() for i, _, html in pages}
    newest = {payload: i for i, payload in sorted(data.items())}
    want = {(i, len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), "response" if newest[x] == i else "revisit",
             None if newest[x] == i else newest[x]) for i, x in data.items()}
    rows = [tuple(r) for r in queries.page_archive_records(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(pages)


def test_vector_groups_and_clusters(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(150, 64))
    x[100:] = x[:50] + 0.3 * rng.normal(size=(50, 64))
    rows = [(i * 3, v) for i, v in enumerate(x.tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    groups = {(i * 3, int(n), c * 3, c == i) for i, (n, c) in enumerate(zip(near.sum(1), components_by_hand(near)))}
    frame = queries.near_embeddings(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept")
    assert {tuple(r) for r in frame.collect()} == groups and near.any()
    clusters = {r.vec_id: tuple(r)[1:] for r in queries.embedding_clusters(spark, str(tmp_path)).collect()}
    assert clusters == clusters_by_hand(rows, 40, 5)


def test_document_fingerprints_shards_and_quality(spark, tmp_path):
    rng = random.Random(9)
    good = [" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(50)) + "." for _ in range(150)]
    texts = [None, "", "Two words", "É È  é\u00a0x y"] + good + ["!! ".join(t.upper().split()) for t in good] + [t + " end" for t in good[:40]]
    labels = [(i, int(4 <= i < 154 or i >= 304)) for i in range(4, len(texts))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def fingerprint(text: str) -> int:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    bits = np.array([fingerprint(t or "") for t in texts], np.uint64)
    groups = components_by_hand(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3)
    got = sorted(tuple(r) for r in queries.simhash_components(spark, str(tmp_path)).collect())
    assert got == [(i, f"{b:016x}", c) for i, (b, c) in enumerate(zip(bits.tolist(), groups))]

    shards = queries.document_shards(spark, str(tmp_path)).collect()
    data = [(t or "").encode() for t in texts]
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in shards} == {
        (i, len(x) + 1, zlib.crc32(x), "bytes", None) for i, x in enumerate(data)} and len(shards) == len(texts)
    for shard in range(8):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots))) and slots

    scored = queries.quality_scores(spark, str(tmp_path)).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
               and r.predicted == int(r.score >= 0.3) for r in scored) and len(scored) == len(texts)
    unseen = [r.predicted == dict(labels)[r.doc_id] for r in scored if r.held_out and r.doc_id >= 4]
    assert sum(unseen) >= 0.97 * len(unseen)
    # Labels of held-out documents don't matter.
    flipped = spark.createDataFrame(labels, "doc_id long, quality int").withColumn(
        "quality", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/again/documents.parquet")
    flipped.write.parquet(f"{tmp_path}/again/labels.parquet")
    again = {r.doc_id: r.score for r in queries.quality_scores(spark, f"{tmp_path}/again").collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score, abs=1e-9) for r in scored)
