"""Removal of long passages that repeat an earlier one, by a distributed merge sort of suffixes.

A passage of ``LENGTH`` bytes repeats if the same bytes also start earlier in the corpus. Sorting every
suffix would multiply the corpus, so suffixes are sampled by content: each window of ``LENGTH`` bytes
has as its anchor the smallest hash among the ``GRAM`` byte strings inside it, and neighbouring windows
with one anchor form a segment. Equal windows have equal anchors, so only segments whose anchor occurs
again can matter. These are sorted in runs, sent front-coded (shared prefix length and rest) to the
part of the order they belong to, and merged there by a loser tree that never compares known prefixes
again. Equal segments then lie side by side; segments that share only an anchor are compared window by
window. In a periodic stretch, as in a long line of one character, all windows after the first period
repeat the bytes just before them, so they are settled where they are found and never sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.tables import shuffle_partitions, text_chunks, written

LENGTH = 100
GRAM = 40
SIDE = (LENGTH - GRAM) // 2  # a window reaches over its anchor by this many bytes on one side at least
PIECE = 1 << 18  # window starts handled in one numpy pass
RUN_SEGMENTS = 100_000
HOT_ANCHOR = 100_000  # anchors with more segments are told apart by what stands beside them
SAMPLED_SHARE = 0.02  # of the texts, to learn which anchors are frequent before all are counted
MOST_FREQUENT = 2000  # so many anchors at most are known as frequent; each other one has a small share
LONGEST_SPAN = 32_000  # longer periodic stretches travel as several spans
_SETTLED = 1 << 62  # marks a place that is a certain repeat; it holds start and size only
_BASE = 0xD1342543DE82EF95
_PLACE = (1 << 20) - 1


def _rolling_hash(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes at every position, built by doubling."""
    part = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    part ^= part >> np.uint64(31)
    whole, done, width = None, 0, 1

    def join(left: np.ndarray, right: np.ndarray, skip: int, size: int) -> np.ndarray:
        count = max(len(data) - skip - size + 1, 0)
        return left[:count] * np.uint64(pow(_BASE, size, 1 << 64)) + right[skip:skip + count]

    while True:
        if length & width:
            whole = part if whole is None else join(whole, part, done, width)
            done += width
        if done == length:
            break
        part, width = join(part, part, width, width), 2 * width
    whole = (whole ^ whole >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ whole >> np.uint64(32)


def find_segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, size and anchor offset of every segment; the offset is -1 for periodic ones.

    ``data`` holds texts one after another; ``ends`` is for every position the end of its text. There
    are fewer positions than an anchor's place can number. All windows of a periodic segment also start
    a little earlier in the text.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = _rolling_hash(data, GRAM)
    low = (hashes & ~np.uint64(_PLACE)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = LENGTH - GRAM + 1, 1
    while 2 * width <= reach:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:count], low[reach - width:reach - width + count])
    anchor = np.where(np.arange(count) + LENGTH <= ends[:count], (low & np.uint64(_PLACE)).astype(np.int64), -1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], count] - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    at = anchor[first]
    gram, size = hashes[at].view(np.int64), last - first + LENGTH
    return gram, first, size, np.where(_periodic(data, ends, gram, first, size, at), -1, at - first)


def _periodic(data: np.ndarray, ends: np.ndarray, gram: np.ndarray, first: np.ndarray, size: np.ndarray,
              at: np.ndarray) -> np.ndarray:
    """Whether each segment equals the bytes of its text that lie one anchor distance before it."""
    found = np.zeros(len(first), bool)
    # Only in periodic text does the next segment follow at once with the same anchor string.
    next_to = np.flatnonzero((np.diff(gram) == 0) & (np.diff(first) == size[:-1] - LENGTH + 1)) + 1
    if not len(next_to):
        return found
    period = at[next_to] - at[next_to - 1]
    texts = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
    inside = first[next_to] - period >= texts[np.searchsorted(texts, first[next_to], side="right") - 1]
    next_to, period = next_to[inside], period[inside]
    for step in np.unique(period):
        own = next_to[period == step]
        same = np.r_[0, np.cumsum(data[step:] == data[:-step])]
        begin = first[own] - step
        found[own] = same[begin + size[own]] - same[begin] == size[own]
    return found


def _joined(owner: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of the stretches that overlapping periodic segments form, in spans of bounded size."""
    new = np.r_[True, (np.diff(owner) != 0) | (start[1:] > (start + size)[:-1])][:len(start)]
    begin = start[new]
    length = np.maximum.reduceat(start + size, np.flatnonzero(new)) - begin if len(start) else begin
    pieces = -(-length // LONGEST_SPAN)
    stretch = np.repeat(np.arange(len(begin)), pieces)
    skip = (np.arange(len(stretch)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST_SPAN
    size = np.minimum(length[stretch] - skip, LONGEST_SPAN)
    return owner[new][stretch], _SETTLED | (begin[stretch] + skip) << 16 | size


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Text numbers, first positions and bytes, in portions of about ``PIECE`` window starts.

    Longer texts are cut so that each window lies in one portion.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text) - LENGTH + 1, 0), PIECE):
            part = text[start:start + PIECE + LENGTH - 1]
            held.append((number, start, part))
            size += len(part)
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def text_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, anchor hash and packed place (start, size, anchor offset) of all segments.

    Periodic stretches come as settled places, each with a hash of its own.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    for held in _pieces(texts):
        sizes = np.array([len(part) for _, _, part in held])
        edges = np.cumsum(sizes)
        gram, first, size, at = find_segments(np.frombuffer(b"".join(p for _, _, p in held), np.uint8),
                                              np.repeat(edges, sizes))
        owner = np.searchsorted(edges, first, side="right")
        start = first - (edges - sizes)[owner] + np.array([s for _, s, _ in held])[owner]
        owner, sent = np.array([n for n, _, _ in held])[owner], at >= 0
        found.append((owner[sent], gram[sent], (start << 16 | size << 8 | at)[sent]))
        if not sent.all():
            owner, place = _joined(owner[~sent], start[~sent], size[~sent])
            found.append((owner, (place.view(np.uint64) * np.uint64(_BASE)).view(np.int64), place))
    return tuple(np.concatenate(x) for x in zip(*found))


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings with a loser tree.

    Each run has its strings and, for each, the length of the prefix shared with the one before. Yields
    run, position and the prefix shared with the last string put out, in order of the strings. Each
    contender carries that prefix: of two different ones the longer belongs to the smaller string, and
    only equal ones need a comparison, which starts behind the prefix. An ended run carries -1.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    place = [0] * len(runs)
    losers, known = [0] * width, [-1] * width

    def compare(run: int, other: int, prefix: int) -> tuple[bool, int]:
        """Whether ``run`` comes first, and the prefix that both strings share."""
        a, b = runs[run][0][place[run]][prefix:], runs[other][0][place[other]][prefix:]
        if a == b:
            return run < other, prefix + len(a)
        size = min(len(a), len(b))
        gap = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
        return a < b, prefix + size - (gap.bit_length() + 7) // 8

    def play(run: int, prefix: int, node: int) -> tuple[int, int]:
        other, theirs = losers[node], known[node]
        if prefix > theirs:
            return run, prefix
        if prefix == theirs >= 0:
            first, both = compare(run, other, prefix)
            if first:
                known[node] = both
                return run, prefix
            losers[node], known[node] = run, both
            return other, prefix
        losers[node], known[node] = run, prefix
        return other, theirs

    level = [(r, 0 if r < len(runs) and runs[r][0] else -1) for r in range(width)]
    while len(level) > 1:
        half = len(level) // 2
        for i in range(half):
            losers[half + i], known[half + i] = level[2 * i + 1]
        level = [play(*level[2 * i], half + i) for i in range(half)]
    run, prefix = level[0]
    while prefix >= 0:
        yield run, place[run], prefix
        place[run] += 1
        prefix = runs[run][1][place[run]] if place[run] < len(runs[run][0]) else -1
        node = (run + width) // 2
        while node:
            run, prefix = play(run, prefix, node)
            node //= 2


def _earlier(*order: np.ndarray) -> np.ndarray:
    """Indices sorted by the given columns, the first one foremost."""
    return np.lexsort(order[::-1])


def _window_hashes(segments: list[bytes], most: int = 4000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number, offset and hash of every window."""
    found = []
    for begin in range(0, len(segments), most):
        some = segments[begin:begin + most]
        sizes = np.array([len(s) for s in some])
        edges = np.cumsum(sizes)
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(some)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = _rolling_hash(np.frombuffer(b"".join(some), np.uint8), LENGTH)
        found.append((owner + begin, offset, hashes[(edges - sizes)[owner] + offset]))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_windows(segments: list[bytes], doc: np.ndarray, mark: np.ndarray,
                     start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment and window offset of all windows that an earlier one among these segments equals."""
    owner, offset, hashes = _window_hashes(segments)
    order = _earlier(hashes, doc[owner], mark[owner], start[owner] + offset)
    new = np.r_[True, np.diff(hashes[order]) != 0]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    again = np.flatnonzero(~new)
    a, b = order[again], order[first[again]]
    # One occurrence can be in two segments' lists; it does not repeat itself.
    apart = (doc[owner[a]] != doc[owner[b]]) | (mark[owner[a]] != mark[owner[b]]) | (
        start[owner[a]] + offset[a] != start[owner[b]] + offset[b])
    a, b = a[apart], b[apart]
    same = np.fromiter((segments[i][p:p + LENGTH] == segments[j][q:q + LENGTH] for i, p, j, q in
                        zip(*(x.tolist() for x in (owner[a], offset[a], owner[b], offset[b])))), bool, len(a))
    return owner[a[same]], offset[a[same]]


_ROW = "part int, strings binary, sizes binary, shared binary, doc binary, mark binary, start binary"
_FIELDS = ("strings", "sizes", "shared", "doc", "mark", "start")
_SPAN = "doc long, mark long, start long, size long"


def _spans(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.int64)) for x in (doc, mark, start, size)],
                                      names=["doc", "mark", "start", "size"])


def suffix_key(segment: bytes, at: int) -> bytes:
    """What a segment is sorted by: its suffix from the anchor on, then the bytes before it and their number."""
    return segment[at:] + segment[:at] + bytes((at,))


def segment_of(key: bytes) -> bytes:
    cut = len(key) - 1 - key[-1]
    return key[cut:-1] + key[:cut]


def _pack(numbers: np.ndarray) -> bytes:
    """Longs with bytes of one weight side by side, which compress well."""
    return np.asarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _row(part: int, strings: bytes, sizes, shared, doc, mark, start) -> dict:
    packed = [zstandard.compress(strings, 3), *(np.asarray(x, np.int16).tobytes() for x in (sizes, shared)),
              *(_pack(x) for x in (doc, mark, start))]
    return {"part": part, **dict(zip(_FIELDS, packed))}


def _encode_runs(slots: list[int], keys: list[bytes], doc: np.ndarray, mark: np.ndarray,
                 start: np.ndarray) -> Iterator[dict]:
    """Sorted, front-coded runs of the segments, one for each part that they fall into.

    Only the earliest of equal segments enters a run; the others are certain repeats, which travel
    beside the runs as spans without strings.
    """
    both = list(zip(slots, keys))
    ranked = sorted(range(len(keys)), key=both.__getitem__)
    fresh = np.array([True, *(both[a] != both[b] for a, b in zip(ranked, ranked[1:]))][:len(ranked)])
    rank = np.empty(len(keys), np.int64)
    rank[ranked] = np.cumsum(fresh)
    order = _earlier(rank, doc, mark, start)
    first = np.r_[True, np.diff(rank[order]) != 0]
    sizes = np.array([len(k) for k in keys])
    again = order[~first]
    if len(again):
        yield _row(slots[again[0]], b"", sizes[again] - 1, [], doc[again], mark[again], start[again])
    order = order[first]
    strings = [keys[i] for i in order]
    cuts = np.flatnonzero(np.r_[True, np.diff(np.array(slots)[order]) != 0, True])
    for a, b in zip(cuts, cuts[1:]):
        run = strings[a:b]
        shared = [0]
        for left, right in zip(run, run[1:]):
            size = min(len(left), len(right))
            gap = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
            shared.append(size - (gap.bit_length() + 7) // 8)
        own = order[a:b]
        yield _row(slots[own[0]], b"".join(s[n:] for s, n in zip(run, shared)), sizes[own], shared,
                   doc[own], mark[own], start[own])


def _decode_run(row: dict) -> tuple[list[bytes], list[int]]:
    rest, at, last, strings = zstandard.decompress(row["strings"]), 0, b"", []
    shared = np.frombuffer(row["shared"], np.int16).tolist()
    for size, prefix in zip(np.frombuffer(row["sizes"], np.int16).tolist(), shared):
        last = last[:prefix] + rest[at:at + size - prefix]
        at += size - prefix
        strings.append(last)
    return strings, shared


def _merge_part(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Spans of all segments and windows of one part that repeat an earlier one."""
    runs = [_decode_run(row) for row in rows]
    first = np.cumsum([0, *(len(strings) for strings, _ in runs)])
    doc, mark, start = (np.concatenate([_unpack(r[c]) for r in rows]) for c in _FIELDS[3:])
    segments: list[bytes] = []
    ids, rank, groups = [], [], []
    last = b""
    for run, place, prefix in merge_runs(runs):
        string = runs[run][0][place]
        if not (prefix == len(string) == len(last)):
            segments.append(segment_of(string))
            groups.append(prefix < GRAM)
            last = string
        ids.append(first[run] + place)
        rank.append(len(segments) - 1)
    ids, rank = np.array(ids), np.array(rank)
    order = _earlier(rank, doc[ids], mark[ids], start[ids])
    ids, rank = ids[order], rank[order]
    new = np.r_[True, np.diff(rank) != 0]
    sizes = np.array([len(s) for s in segments])
    again, earliest = ids[~new], ids[new]
    yield _spans(doc[again], mark[again], start[again], sizes[rank[~new]])
    # Different segments of one anchor may still share windows.
    group = np.cumsum(groups)
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    cut = 0
    while cut < len(shared):
        end = min(cut + 4000, len(shared))
        while end < len(shared) and group[shared[end]] == group[shared[end - 1]]:
            end += 1
        some, cut = shared[cut:end], end
        own = earliest[some]
        owner, offset = repeated_windows([segments[i] for i in some], doc[own], mark[own], start[own])
        yield _windows_to_spans(doc[own], mark[own], start[own], owner, offset)


def _windows_to_spans(doc, mark, start, owner, offset) -> pa.RecordBatch:
    """One span for each run of neighbouring windows of a segment."""
    order = _earlier(owner, offset)
    owner, offset = owner[order], offset[order]
    edge = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(offset) != 1), True][:len(owner) + 1])
    if not len(owner):
        return _spans(owner, owner, owner, owner)
    a, b = edge[:-1], edge[1:] - 1
    return _spans(doc[owner[a]], mark[owner[a]], start[owner[a]] + offset[a], offset[b] - offset[a] + LENGTH)


def _keyed(docs: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``doc`` and ``mark``, which name a text and give the order of the corpus, and each text once.

    Ids that occur more than once are told apart by the hash of their text. Rows without an id come last,
    each with a number of its own.
    """
    rows = docs.withColumn("doc", F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)))
    several = rows.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("several"))
    if several.isEmpty():
        rows = rows.withColumn("mark", F.lit(0).cast("long"))
        return rows, rows
    mark = (F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
            .when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0)))
    # Another evaluation could number the rows differently.
    rows = written(rows.join(several, "doc", "left").withColumn("mark", mark).drop("several"), "keyed-texts")
    return rows, rows.select("doc", "mark", "text").dropDuplicates(["doc", "mark"])


def frequent_anchors(segments: DataFrame, share: float, hot_anchor: int) -> dict[int, bool]:
    """The most frequent anchors of a sample, each with whether it has more than ``hot_anchor`` segments in all.

    They only decide how segments travel, never whether they are compared. At most ``MOST_FREQUENT`` are
    returned, whatever the size of the corpus.
    """
    counted = (segments.where(F.col("place") < _SETTLED).groupBy("gram").count().where("count >= 20")
               .orderBy(F.desc("count"), "gram").limit(MOST_FREQUENT))
    return {row["gram"]: row["count"] > share * hot_anchor for row in counted.collect()}


def repeated_spans(docs: DataFrame, hot_anchor: int = HOT_ANCHOR, share: float = SAMPLED_SHARE) -> DataFrame:
    """Spans ``start``, ``size`` of the texts ``doc``, ``mark`` that repeat earlier bytes; they may overlap.

    ``docs`` has ``doc``, ``mark`` and ``text`` (binary), and each text once. The join that fetches the texts of the segments
    keeps all columns, so that a caller who joins ``docs`` by the same keys uses the same exchange. An
    anchor that is frequent in a sample of ``share`` of the texts surely occurs again, so its segments
    need no counting and are not gathered by anchor.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            owner, gram, place = text_segments(batch.column("text").to_pylist())
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(owner), batch.column("mark").take(owner), pa.array(gram), pa.array(place)],
                names=["doc", "mark", "gram", "place"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in _FIELDS)])
        slots, keys, places = [], [], []

        def flush() -> pa.RecordBatch:
            doc, mark, start = (np.array(x, np.int64) for x in zip(*places))
            return pa.RecordBatch.from_pylist(list(_encode_runs(slots, keys, doc, mark, start)), schema)

        for batch in text_chunks(batches):
            for row in batch.select(["doc", "mark", "text", "hits"]).to_pylist():
                text, doc, mark = row["text"], row["doc"], row["mark"]
                settled = [place ^ _SETTLED for place in row["hits"] if place >= _SETTLED]
                if settled:
                    slot = crc32(b"%d %d" % (doc, mark)) % parts
                    own = np.full(len(settled), doc), np.full(len(settled), mark)
                    yield pa.RecordBatch.from_pylist([_row(slot, b"", [place & 0xFFFF for place in settled], [], *own,
                                                           np.array(settled) >> 16)], schema)
                for place in row["hits"]:
                    if place >= _SETTLED:
                        continue
                    hot, place = place < 0, place if place >= 0 else ~place
                    start, size, at = place >> 16, place >> 8 & 255, place & 255
                    segment = text[start:start + size]
                    sides = [segment[at:at + GRAM]]
                    if hot:
                        sides = [side for side in (segment[max(at - SIDE, 0):at + GRAM], segment[at:at + GRAM + SIDE])
                                 if len(side) == GRAM + SIDE]
                    key = suffix_key(segment, at)
                    for slot in {crc32(side) % parts for side in sides}:
                        slots.append(slot)
                        keys.append(key)
                        places.append((doc, mark, start))
                    if len(keys) >= RUN_SEGMENTS:
                        yield flush()
                        slots, keys, places = [], [], []
        if keys:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shared"]:
                    held.setdefault(row["part"], []).append(row)
                else:
                    doc, mark, start = (_unpack(row[c]) for c in _FIELDS[3:])
                    yield _spans(doc, mark, start, np.frombuffer(row["sizes"], np.int16))
        for part in list(held):
            yield from _merge_part(held.pop(part))

    kind = "doc long, mark long, gram long, place long"
    texts = docs.select("doc", "mark", "text")
    known = frequent_anchors(texts.sample(share, seed=0).mapInArrow(sample, kind), share, hot_anchor)
    shared = spark.sparkContext.broadcast((np.array(sorted(known), np.int64), np.array([known[g] for g in sorted(known)], bool)))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments with ``sure`` for those that need no counting; these are dealt out by their place instead."""
        grams, hot = shared.value
        for batch in sample(batches):
            gram, place = batch.column("gram").to_numpy(), batch.column("place").to_numpy()
            at = np.minimum(np.searchsorted(grams, gram), max(len(grams) - 1, 0))
            sure = grams[at] == gram if len(grams) else np.zeros(len(gram), bool)
            own = batch.column("doc").to_numpy() * 0x9E3779B1 + place
            place = np.where(sure & hot[at], ~place, place) if len(grams) else place
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("mark"), pa.array(np.where(sure, own, gram)), pa.array(place),
                 pa.array(sure | (place >= _SETTLED))], names=["doc", "mark", "gram", "place", "sure"])

    segments = texts.mapInArrow(routed, kind + ", sure boolean")
    again = (segments.withColumn("n", F.count_if(~F.col("sure")).over(Window.partitionBy("gram"))).where("sure OR n > 1")
             .groupBy("doc", "mark")
             .agg(F.collect_list(F.when(~F.col("sure") & (F.col("n") > hot_anchor), F.bitwise_not("place"))
                                 .otherwise(F.col("place"))).alias("hits")))
    found = docs.join(again.hint("shuffle_hash"), ["doc", "mark"])
    return found.mapInArrow(runs, _ROW).repartition(parts, "part").mapInArrow(merge, _SPAN)


def merge_spans(starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the maximal runs that the spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist()))


def whole_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span without characters that lie partly outside of it."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def without_repeats(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                    characters: bool = False) -> DataFrame:
    """The ``carry`` columns, ``kept`` (binary), ``n_removed`` and ``n_spans`` of every document.

    Every byte that lies in a repeated passage of ``LENGTH`` bytes is removed; what repeats is judged on
    the whole input, in the order of ids and positions. ``n_spans`` counts the removed runs. With
    ``characters`` no character is cut in two. Null text counts as empty. Repeated rows, with equal id
    and text, are one document and get equal results. Every row without an id is a document of its own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*carry).alias("carried"), text.alias("text"))
    rows, once = (keyed.drop("id") for keyed in _keyed(rows, "id"))
    spans = (repeated_spans(once).groupBy("doc", "mark")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")))
    schema = docs.select(*carry).schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            kept, removed, count = [], [], []
            for text, starts, sizes in zip(part.column("text").to_pylist(), part.column("starts"), part.column("sizes")):
                runs = merge_spans(*(x.values.to_numpy() for x in (starts, sizes))) if starts.is_valid else []
                if characters:
                    runs = [whole_characters(text, a, b) for a, b in runs]
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [*part.column("carried").flatten(), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                names=[*carry, "kept", "n_removed", "n_spans"])

    joined = rows.join(spans.hint("shuffle_hash"), ["doc", "mark"], "left")
    return joined.select("carried", "text", "starts", "sizes").mapInArrow(cut, schema)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, at whole characters; other columns stay.

    No row goes: a text that repeats earlier ones entirely becomes empty, and null text stays null. A
    column ``n_chars`` is set to the new length.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others, F.col("text").isNull().alias("_no_text")).alias("row"))
    cut = without_repeats(rows, ["row"], characters=True)
    text = F.when(~F.col("row._no_text"), F.col("kept").cast("string"))
    columns = {c: F.col("row").getField(c) for c in others} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))
