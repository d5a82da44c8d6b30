"""Remove every string of a given length that occurs more than once in a collection, byte by byte.

Sorting all suffixes of a collection would move each byte hundreds of times,
so only some are sorted.  In every window of ``length`` bytes, the start of
the half-length string with the smallest hash is its anchor.  Equal windows
have equal anchors, so a window can only be repeated if the string at its
anchor is.  Strings that occur once drop out after a count of their hashes.

The suffixes at the remaining anchors are sorted as in a distributed merge
sort.  Tasks turn their texts into sorted runs in which each suffix leaves
out what it shares with the one before.  Suffixes with the same beginning
meet in one bucket, where a loser tree merges the runs.  It knows how much
each suffix shares with the last winner and never compares those bytes
again.  Neighbours in the merged order that share half a window or more are
compared window by window.

A passage that very many different texts hold would make one bucket too
large.  The windows at its anchors are counted by their digests instead, in
a grouping that Spark can pre-aggregate and split.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.llm.storage import saved
from depthflow.llm.words import row_slices, text_buffers

RUN_SUFFIXES = 100_000
BUCKET_SUFFIXES = 20_000
# Anchors with more occurrences than this are common.
COMMON = 2_000

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _string_hashes(data: np.ndarray, length: int, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    sums = np.cumsum(_BYTES[data] * powers[:len(data)], dtype=np.uint64)
    found = sums[length - 1:].copy()
    found[1:] -= sums[:-length]
    found *= inverses[:len(found)]
    found ^= found >> np.uint64(32)
    return found * _SPREAD


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every place, the first place of the smallest value among ``width`` from there on."""
    least, place, have = values, np.arange(len(values), dtype=np.int32), 1
    while have < width:
        step = min(have, width - have)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        have += step
    return place


def _anchors(texts: pa.Array, length: int) -> Iterator[tuple]:
    """(row, text bytes, first and last window start, anchor, hash at the anchor) of every row with windows.

    There is one entry per anchor; starts and anchors count from the row's
    first byte.
    """
    half = length // 2
    data, offsets = text_buffers(texts)
    powers = inverses = np.zeros(0, np.uint64)
    for first, last in row_slices(offsets, 1 << 19):
        part = data[offsets[first]:offsets[last]]
        if len(part) < length:
            continue
        if len(powers) < len(part):
            powers, inverses = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        hashes = _string_hashes(part, half, powers, inverses)
        place = _least_places(hashes, length - half + 1)
        for row in range(first, last):
            begin, end = offsets[row] - offsets[first], offsets[row + 1] - offsets[first]
            if end - begin >= length:
                at = place[begin:end - length + 1]
                new = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
                yield (row, part[begin:end], new, np.append(new[1:], len(at)) - 1, at[new] - begin,
                       hashes[at[new]].view(np.int64))


def _profile(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, digest, n_bytes and the hashes at the anchors of every document."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found, counts = [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
            for row, _, _, _, _, hashes in _anchors(texts, length):
                # Two of a series of equal ones are enough to show that it is repeated.
                keep = np.ones(len(hashes), bool)
                keep[2:] = (hashes[2:] != hashes[1:-1]) | (hashes[2:] != hashes[:-2])
                found.append(hashes[keep])
                counts[row] = keep.sum()
            raw = [(x or "").encode() for x in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([hashlib.sha256(x).digest() for x in raw], pa.binary()),
                pa.array([len(x) for x in raw], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                         pa.array(np.concatenate(found)))],
                ["doc_id", "digest", "n_bytes", "anchors"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, digest binary, n_bytes long, anchors array<long>")


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """Number of leading bytes that ``a`` and ``b`` share, of which ``known`` are known."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Per string of a sorted list, the length shared with the one before, and the rest."""
    shared = [0, *map(shared_length, strings, strings[1:])][:len(strings)]
    return shared, [x[n:] for x, n in zip(strings, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded sorted runs with a loser tree.

    Yields (run, place in it, length shared with the string before in the
    merged order, string).  Each contestant carries the length it shares with
    the last winner: whoever shares more is smaller, and only equal lengths
    call for a comparison, which starts behind them.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    text, place = [b""] * width, [-1] * width
    losers: list[tuple[int, int]] = [(-1, 0)] * width

    def advance(run: int) -> int:
        """Take the run's next string; its shared length, or -1 at the end."""
        place[run] += 1
        if run >= len(runs) or place[run] == len(runs[run][0]):
            return -1
        shared = runs[run][0][place[run]]
        text[run] = text[run][:shared] + runs[run][1][place[run]]
        return shared

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """(winner, loser) of two (shared length, run)."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        x, y = text[a[1]], text[b[1]]
        n = shared_length(x, y, a[0])
        return (a, (n, b[1])) if x[n:n + 1] <= y[n:n + 1] else (b, (n, a[1]))

    def build(node: int) -> tuple[int, int]:
        if node >= width:
            return advance(node - width), node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while best[0] >= 0:
        shared, run = best
        yield run, place[run], shared, text[run]
        best, node = (advance(run), run), (run + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _key(suffix: bytes, before: bytes) -> bytes:
    return hashlib.blake2b(len(before).to_bytes(4, "little") + before + suffix, digest_size=16).digest()


_PARTS = ("row long, first array<int>, keys array<binary>, bucket int, shared array<int>, rest array<binary>, "
          "before array<binary>, repeated array<boolean>, key binary, windows array<binary>, twice boolean")


def _runs(candidates: DataFrame, length: int, buckets: int) -> DataFrame:
    """Suffixes at repeated anchors as front-coded runs, and where they came from.

    Rows are of three kinds.  With ``row``: the first window start and the
    context key of each repeated anchor of a text.  With ``bucket``: a sorted
    run of distinct suffixes, each with the bytes before it that its windows
    reach.  With ``key``: digests of the windows at a common anchor.
    """
    names = [x.split()[0] for x in _PARTS.split(", ")]
    schema = pa.schema([
        ("row", pa.int64()), ("first", pa.list_(pa.int32())), ("keys", pa.list_(pa.binary())), ("bucket", pa.int32()),
        ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
        ("repeated", pa.list_(pa.bool_())), ("key", pa.binary()), ("windows", pa.list_(pa.binary())),
        ("twice", pa.bool_())])

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{n: x.get(n) for n in names} for x in rows], schema)

    def flush(suffixes: dict[int, Counter], common: Counter) -> Iterator[pa.RecordBatch]:
        rows = []
        for bucket, found in suffixes.items():
            order = sorted(found)
            shared, rest = front_code([x for x, _ in order])
            rows.append({"bucket": bucket, "shared": shared, "rest": rest, "before": [y for _, y in order],
                         "repeated": [found[x] > 1 for x in order]})
        for (suffix, before), n in common.items():
            whole = before + suffix
            rows.append({"key": _key(suffix, before), "twice": n > 1, "windows": [
                hashlib.blake2b(whole[i:i + length], digest_size=16).digest() for i in range(len(whole) - length + 1)]})
        suffixes.clear()
        common.clear()
        for at in range(0, len(rows), 1_000):
            yield batch_of(rows[at:at + 1_000])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: dict[int, Counter] = defaultdict(Counter)
        common: Counter = Counter()
        held = 0
        for batch in batches:
            rows, hits, often = batch.column(0).to_numpy(), batch.column(2), batch.column(3)
            owners = []
            for row, data, first, last, anchor, hashes in _anchors(batch.column(1), length):
                chosen = np.flatnonzero(np.isin(hashes, hits[row].values.to_numpy()))
                hot = set(often[row].as_py() or ())
                text, keys = data.tobytes(), []
                for i in chosen:
                    it = text[anchor[i]:last[i] + length], text[first[i]:anchor[i]]
                    keys.append(_key(*it))
                    if int(hashes[i]) in hot:
                        common[it] += 1
                    else:
                        suffixes[int(hashes[i]) % buckets][it] += 1
                owners.append({"row": int(rows[row]), "first": first[chosen].tolist(), "keys": keys})
                held += len(chosen)
                if held >= RUN_SUFFIXES:
                    yield from flush(suffixes, common)
                    held = 0
            yield batch_of(owners)
        yield from flush(suffixes, common)

    return candidates.select("row", "text", "hits", "common").mapInArrow(runs, _PARTS)


def _spans(starts: list[int]) -> list[int]:
    """First and last of each series of consecutive numbers."""
    starts = np.asarray(starts)
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)]], axis=1).ravel().tolist()


def _repeated_windows(group: list[tuple[bytes, bytes, bool]], length: int) -> Iterator[tuple[bytes, list[int]]]:
    """(context key, spans of repeated windows) for suffixes that share half a window.

    Windows are numbered from the first one of a context.  Only windows that
    lie equally far before the anchor can be equal.
    """
    seen: Counter = Counter()
    windows = []
    for suffix, before, repeated in group:
        whole = before + suffix
        mine = [(len(before) - i, whole[i:i + length]) for i in range(len(whole) - length + 1)]
        windows.append(mine)
        if len(group) > 1:
            seen.update(mine)
    for (suffix, before, repeated), mine in zip(group, windows):
        hit = [i for i, window in enumerate(mine) if repeated or seen[window] > 1]
        if hit:
            yield _key(suffix, before), _spans(hit)


def _merge(length: int):
    def merge(table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("shared", "rest", "before", "repeated")]
        found: list[tuple[bytes, list[int]]] = []
        group: list[tuple[bytes, bytes, bool]] = []
        for run, place, shared, suffix in merge_runs(list(zip(columns[0], columns[1]))):
            if shared < length // 2:
                found += _repeated_windows(_united(group), length)
                group = []
            group.append((suffix, columns[2][run][place], columns[3][run][place]))
        found += _repeated_windows(_united(group), length)
        return pa.table({"key": pa.array([k for k, _ in found], pa.binary()),
                         "spans": pa.array([s for _, s in found], pa.list_(pa.int32()))})

    return merge


def _united(group: list[tuple[bytes, bytes, bool]]) -> list[tuple[bytes, bytes, bool]]:
    """Make one of equal contexts from several runs, and note that it is repeated."""
    once: dict[tuple[bytes, bytes], bool] = {}
    for suffix, before, repeated in group:
        once[suffix, before] = repeated or (suffix, before) in once
    return [(*context, repeated) for context, repeated in once.items()]


def _strip(found: DataFrame, length: int) -> DataFrame:
    """Texts without the bytes that their repeated windows cover."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for place in places:
                    spans = np.array(place["spans"]) + place["first"]
                    np.add.at(edges, spans[::2], 1)
                    np.add.at(edges, spans[1::2] + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["digest", "kept", "n_removed", "n_spans"])

    return found.select("digest", "text", "places").mapInArrow(
        strip, "digest binary, kept binary, n_removed long, n_spans long")


def repeated_strings(documents: DataFrame, length: int = 200) -> tuple[DataFrame, DataFrame]:
    """Find every byte that a string of ``length`` bytes covers which also starts anywhere else.

    All occurrences count and all are removed, also within one text and where
    they overlap; strings don't cross documents.  Returns two tables.  The
    first has one row per document: doc_id, digest (SHA-256 of its UTF-8
    text), n_bytes and copied, which says that another row has the same text.
    A copied text of ``length`` bytes or more is removed whole.  The second
    has the other texts that lose bytes, once each: digest, kept (the bytes
    that stay, which may cut a character), n_removed and n_spans, the number
    of separate runs that are removed.

    A null text is empty.  Rows that repeat a doc_id are separate documents,
    and doc_id may be null.  Other columns are left out.
    """
    profiles = saved(_profile(documents, length).withColumn("row", F.monotonically_increasing_id()), "profiles")
    copies = (profiles.groupBy("digest").agg(F.count("*").alias("n"), F.min("row").alias("original"))
              .where("n > 1").select("digest", "original").hint("rebalance"))
    known = profiles.select("doc_id", "digest", "n_bytes", "row", "anchors").join(copies, "digest", "left")
    summary = known.select("doc_id", "digest", "n_bytes", F.col("original").isNotNull().alias("copied"))

    texts = known.where("original IS NULL OR original = row").where(F.col("n_bytes") >= length)
    anchors = texts.select("row", F.explode("anchors").alias("anchor"))
    repeated = (anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").hint("rebalance"))
    hits = (anchors.join(repeated, "anchor").groupBy("row")
            .agg(F.collect_set("anchor").alias("hits"),
                 F.collect_set(F.when(F.col("n") > COMMON, F.col("anchor"))).alias("common")))
    wanted = texts.select("doc_id", "digest", "row", F.col("original").isNotNull().alias("copied")).join(hits, "row")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("digest") == F.col("_digest"))
    candidates = saved(
        documents.select(F.col("doc_id").cast("long").alias("_doc_id"), "text",
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("_digest"))
        .join(wanted, same).select("row", "digest", "copied", "text", "hits", "common"), "candidates")

    total = candidates.agg(F.sum(F.size("hits"))).first()[0] or 0
    parts = saved(_runs(candidates, length, 1 + total // BUCKET_SUFFIXES), "runs")
    merged = (parts.where("bucket IS NOT NULL").groupBy("bucket")
              .applyInArrow(_merge(length), "key binary, spans array<int>"))
    windows = (parts.where("key IS NOT NULL")
               .select("key", "twice", F.posexplode("windows").alias("place", "window")))
    often = (windows.groupBy("window")
             .agg((F.sum(F.when(F.col("twice"), 2).otherwise(1)) > 1).alias("again")).where("again").hint("rebalance"))
    common = (windows.select("key", "place", "window").join(often, "window").groupBy("key")
              .agg(F.collect_set("place").alias("places"))
              .select("key", F.flatten(F.transform("places", lambda i: F.array(i, i))).alias("spans")))

    owners = (parts.where("row IS NOT NULL").select("row", F.arrays_zip("first", "keys").alias("it"))
              .select("row", F.inline("it")).withColumnRenamed("keys", "key"))
    places = (owners.join(merged.union(common).hint("rebalance"), "key").groupBy("row")
              .agg(F.collect_set(F.struct("first", "spans")).alias("places")))
    lost = candidates.where("NOT copied").select("row", "digest", "text").join(places, "row")
    return summary, _strip(lost, length)
