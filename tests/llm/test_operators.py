"""Training-data jobs against brute-force versions, round trips and held-out accuracy.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carepath.llm import decontamination, lattice, quality, repeats, sharding, simhash, token_codec, token_counts, url_filter, warc
from carepath.llm.bpe import BpeModel
from carepath.llm.components import connected_components
from carepath.session import scratch_path

ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\t", "<|endoftext|>x<|startoftext|>", "É\u0301 ΣΑΣ İ 中文 😀",
             "same text here", "same text here", "word " * 20_000, "x" * 30_000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")


def test_tokens_equal_the_library(spark):
    rng = random.Random(1)
    letters = [*"aaabeTHE'sdlmrv  \n\t019.,!?<|>_-", "<|endoftext|>", "é", "\u0301", "\xa0", "\x85", "Σ", "中", "😀"]
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    docs = docs_of(spark, texts)
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    tokens = token_codec.encode_texts(docs, tokenizer("byte_bpe_50k.json"), ["doc_id"])
    got = {r.doc_id: r.ids for r in tokens.collect()}
    assert [got[i] for i in range(len(texts))] == [
        e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    decoded = {r.doc_id: r.decoded for r in token_codec.decode_ids(tokens, tokenizer("byte_bpe_50k.json"), ["doc_id"]).collect()}
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), ["doc_id"]).collect()}
    assert [counts[i] for i in range(len(texts))] == [
        len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def without_repeats_by_hand(texts: list[bytes]) -> list[bytes]:
    seen, out = set(), []
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - repeats.LENGTH + 1):
            window = text[i:i + repeats.LENGTH]
            if window in seen:
                covered[i:i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        out.append(bytes(c for c, gone in zip(text, covered) if not gone))
    return out


@pytest.mark.parametrize("hot", [100_000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, hot):
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdé fgh", k=rng.randint(60, 260))) for _ in range(12)]
    texts = [None, "", "ab" * 400, "ab" * 300] + [
        "".join(rng.choice(passages)[rng.randint(0, 40):] + "".join(rng.choices("xyz ", k=rng.randint(0, 30)))
                for _ in range(rng.randint(1, 6))) for _ in range(150)]
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (hot, 0.3))
    got = {r.doc_id: r for r in repeats.without_repeats(docs_of(spark, texts), ["doc_id"]).collect()}
    want = without_repeats_by_hand([(t or "").encode() for t in texts])
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    cut = repeats.cut_repeats(docs_of(spark, texts))
    assert cut.columns == ["doc_id", "text", "score"] and cut.count() == len(texts)


def test_repeated_rows_and_missing_ids_keep_one_copy(spark):
    rng = random.Random(11)
    a, b, c, d = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(4))
    once = [(1, a), (2, b[:150] + c), (2, d), (3, "x" + a[50:])]
    rows = [*once, once[0], once[1], once[1], (None, b), (None, b), (None, b), (None, "short"), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs, ["doc_id"]).collect()]
    kept = dict(zip(once, without_repeats_by_hand([t.encode() for _, t in once])))
    alone = without_repeats_by_hand([t.encode() for _, t in once + rows[7:]])[len(once):]
    want = [(row[0], kept[row]) for row in rows[:7]] + [(None, text) for text in alone]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert kept[once[0]] == a.encode() and alone.count(b"") == 2


def test_merge_runs_orders_all_strings():
    rng = random.Random(5)
    for _ in range(100):
        runs = []
        for _ in range(rng.randint(1, 7)):
            strings = sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 8)))
            runs.append((strings, [0, *(len(os.path.commonprefix(p)) for p in zip(strings, strings[1:]))]))
        merged = [runs[run][0][place] for run, place, _ in repeats.merge_runs(runs)]
        assert merged == sorted(s for strings, _ in runs for s in strings)


def components_by_hand(near: np.ndarray) -> list[int]:
    label = np.arange(len(near))
    while True:
        lower = np.array([min(label[row].min(initial=i), label[i]) for i, row in enumerate(near)])
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice(["ka", "lo", "mi "]) for _ in range(300)) for _ in range(30)]
    texts = ODD_TEXTS + base + [t + rng.choice(["", " end", " mi ka", " lo lo lo"]) for t in base for _ in range(4)]
    bits = np.array([simhash.simhash((t or "").encode()) for t in texts], np.uint64)
    want = components_by_hand(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3)
    got = {r.id: r.component_id for r in simhash.simhash_groups(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want
    kept = simhash.without_near_copies(docs_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_near_copies_under_shared_ids_are_judged_by_text(spark):
    rng = random.Random(12)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (3, c), (4, c), (4, c), (None, a), (None, a)]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a)], key=str)


def test_crowded_blocks_lose_no_link(spark):
    rng = np.random.default_rng(0)
    bits = np.unique(rng.integers(0, 1 << 62, 40)[:, None] ^ (1 << rng.integers(0, 62, (40, 10))))
    nodes = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits)], "node long, bits long")
    links = simhash.near_fingerprint_links(nodes, hot=2)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = components_by_hand(np.bitwise_count(bits[:, None] ^ bits[None]) <= 3)
    assert [got.get(i, i) for i in range(len(bits))] == want


@pytest.mark.parametrize("hot", [4096, 8])
def test_near_vectors_equal_brute_force(spark, hot):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([centres, centres[:5].repeat(12, 0) + 0.05 * rng.normal(size=(60, 16)), centres[:3]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [1.0, None]), (1005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in lattice.near_vectors(table, hot_cell=hot).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i].component_id for i in range(len(x))] == components_by_hand(near)
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_vectors_near_the_limit_are_linked(spark):
    rng = np.random.default_rng(13)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.93, len(a))[:, None]
    x = np.concatenate([a, cosine * a + np.sqrt(1 - cosine ** 2) * b])
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(table).collect()}
    near = x @ x.T >= 0.9
    assert [got[i] for i in range(len(x))] == [(n - 1, i % len(a)) for i, n in enumerate(near.sum(1).tolist())]


def test_shards_are_even_and_whole(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS[:9] + ["".join(rng.choices("abc ", k=rng.randint(0, 400))) for _ in range(3000)] + ["hot text"] * 1500
    rows = sharding.assign_shards(docs_of(spark, texts), shards=4).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == len(texts) and max(sizes) < 1.03 * min(sizes)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if r.text_crc32 == zlib.crc32(b"hot text")}) == 1


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(7)
    item = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
    edited = item.replace(item[40:44], "zz", 1)
    texts = [None, "", "clean words only", "before " + item.upper() + " after", "x " + edited, item[:90]]
    items = spark.createDataFrame([(1, item), (2, None), (3, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs_of(spark, texts), items).collect()}
    assert found == {(3, 1), (4, 1)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs_of(spark, texts), items).collect()) == [0, 1, 2, 5]


def test_leaks_go_whatever_their_ids(spark):
    item = "which of these made up words is the longest one of all"
    rows = [(None, "so " + item), (None, "clean"), (1, item + " or not"), (1, "also clean"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = [tuple(r) for r in decontamination.without_leaks(docs, items).collect()]
    assert sorted(kept, key=str) == sorted([(None, "clean"), (1, "also clean"), (2, None)], key=str)


def test_quality_is_learned(spark):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(60)) + "." for _ in range(200)]
    junk = ["!! ".join(t.upper().split()) for t in prose]
    docs = docs_of(spark, prose + junk + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    right = [(scores[i] >= 0.3) == (i < 200) for i in range(1, 400, 2)]
    assert sum(right) > 0.97 * len(right) and all(0 <= s <= 1 for s in scores.values())


def test_url_verdicts(spark):
    rules = [url_filter.UrlRule("net/", "block"), url_filter.UrlRule("a.net/en/", "allow")]
    urls = [None, "", "no scheme", "http://A.net/en/1?q", "https://x.a.net/de/", "http://b.net", "http://bnet/", "x://b.net/#f"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i].host for i in range(8)] == ["", "", "", "a.net", "x.a.net", "b.net", "bnet", "b.net"]
    assert [got[i].rule for i in range(8)] == [None, None, None, "a.net/en/", "net/", None, None, "net/"]
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_archives_round_trip(spark):
    payloads = [None, "", "<p>é</p>", "<p>é</p>", "<p>\r\n\r\n</p>" * 5000, *(f"<p>{i} text of a page</p>" * 20 for i in range(60))]
    pages = spark.createDataFrame([(i - 2, None if i == 3 else f"http://x/{i}\n", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    archives = warc.archive_pages(pages, scratch_path(spark, "test-archives"))
    archives = spark.createDataFrame(archives.collect(), archives.schema)
    got = {r.page_id: r for r in warc.read_archives(spark, archives).collect()}
    assert len(got) == len(payloads)
    for i, payload in enumerate(payloads):
        row, data = got[i - 2], (payload or "").encode()
        assert row.payload_bytes == len(data) and row.payload_digest == warc.payload_digest(data)
        assert row.record_type == ("revisit" if i in (0, 2) else "response")
        assert row.payload is None or bytes(row.payload) == data
    assert got[-2].refers_to == -1 and got[0].refers_to == 1


def test_pages_without_ids_are_archived(spark):
    rows = [(None, "http://x/1", "<p>a</p>"), (None, "http://x/2", "<p>a</p>"), (None, None, None),
            (7, "http://x/7", "<p>a</p>"), (8, "http://x/8", "<p>a</p>"), (None, "http://x/3", "<p>b</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.archive_pages(pages, scratch_path(spark, "test-archives"))
    archives = spark.createDataFrame(archives.collect(), archives.schema)
    got = [(r.page_id, r.url, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, archives).collect()]
    want = [(page, url, 8 if page == 7 else None, None if page == 7 else (html or "").encode()) for page, url, html in rows]
    assert sorted(got, key=str) == sorted(((p, u, r, d and bytes(d)) for p, u, r, d in want), key=str)


def test_empty_tables(spark):
    docs = docs_of(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [simhash.simhash_groups(docs), repeats.cut_repeats(docs), sharding.assign_shards(docs),
               decontamination.find_leaks(docs, items), lattice.near_vectors(vectors),
               url_filter.judge_urls(pages, []), quality.of_good_quality(docs, quality.fit_quality_model(docs, labels)),
               warc.read_archives(spark, warc.archive_pages(pages, scratch_path(spark, "test-archives")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    rows = out.select("doc_id", "round_trip").collect()
    assert all(r.round_trip for r in rows) and 600 < len(rows) < 1000
    assert len({r.doc_id for r in rows}) == len(rows)


def test_lattice_cells_grow_finer_with_the_table():
    def share(vectors):
        index = lattice.choose_index(vectors, 0.9)
        return index.tables * lattice._chance_odds(index.fineness) ** index.points

    shares = [share(n) for n in (10_000, 100_000, 1_000_000, 100_000_000)]
    assert all(b < a / 5 for a, b in zip(shares, shares[1:])), shares


def test_mixed_white_space_is_encoded_as_the_library_does():
    rng = random.Random(14)
    parts = ["word", "a", " ", " ", "\xa0", "\t", "\n", "　", "\x85", "é", "9", ".", "'s"]
    texts = ["word \xa0 \xa0 word"] + ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(40_000)]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = token_codec.Encoder(BpeModel.from_file(tokenizer("byte_bpe_50k.json")))
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_periodic_texts_are_settled_without_segments():
    for text in (b"=" * 5_000_000, b"abcabd " * 300_000):
        _, _, places = repeats.text_segments([text])
        assert len(places) < 300
        settled = places[places >= repeats._SETTLED] ^ repeats._SETTLED
        assert len(text) - 300 < len(set().union(*(range(p >> 16, (p >> 16) + (p & 0xFFFF)) for p in settled.tolist())))


@pytest.mark.parametrize("share", [0.02, 0.9])
def test_repeats_in_periodic_and_frequent_passages_equal_brute_force(spark, monkeypatch, share):
    rng = random.Random(15)
    passages = ["".join(rng.choices("abcdé fgh", k=rng.randint(60, 260))) for _ in range(12)]
    passages += ["=" * 400, "ab" * 300, "- - " * 90, "xyzzy" * 100, "a" * 99, "=" * 101]
    texts = ["".join(rng.choice(passages)[rng.randint(0, 40):] + "".join(rng.choices("xyz =ab", k=rng.randint(0, 30)))
                     for _ in range(rng.randint(1, 6))) for _ in range(600)]
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (repeats.HOT_ANCHOR, share))
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs_of(spark, texts), ["doc_id"]).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats_by_hand([t.encode() for t in texts])


def test_short_items_are_not_found_inside_words(spark):
    texts = ["cannot or nothing", "it is not so", "Not!", "(not)", "knot", "not"]
    items = spark.createDataFrame([(1, "not")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs_of(spark, texts), items).collect()) == [1, 2, 3, 5]


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_archive_folders_may_use_any_name_of_s3(monkeypatch, scheme):
    asked = []
    monkeypatch.setattr(warc, "fs", type("Stores", (), {"FileSystem": type("Store", (), {"from_uri": asked.append})}))
    warc.open_store(f"{scheme}://bucket/folder")
    warc.open_store("/shared/folder")
    assert asked == ["s3://bucket/folder", "file:///shared/folder"]


def test_vectors_visit_few_more_cells_in_a_larger_table():
    small, large = (lattice.choose_index(vectors, 0.9) for vectors in (10_000, 50_000))
    assert large.tables * (1 + large.visits) <= 2 * small.tables * (1 + small.visits)
