"""Operators on documents against plain-Python statements of the same rules, on small invented rows."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depthflow.llm import mixing, packing, passages, shingles, wavelet
from depthflow.llm.tokens import WordEncoder, tokenizer_path
from depthflow.llm.words import WORD_PATTERN, window_hashes, words_of

SCHEMA = "doc_id long, text string, source string"


def invented(n=120, seed=1):
    """Made-up documents with copies, near copies, shared passages, nulls, empty and long texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 4)))
    text = lambda k: " ".join(word() for _ in range(k))
    rows, passage = [], text(60)
    for i in range(n):
        kind = r.randrange(8)
        earlier = [x for x in rows if x[1]]
        if kind == 0 and earlier:
            body = r.choice(earlier)[1]
        elif kind == 1 and earlier:
            words = r.choice(earlier)[1].split(" ")
            words[r.randrange(len(words))] = "changed"
            body = " ".join(words)
        elif kind == 2:
            body = f"{text(r.randint(0, 30))}\n{passage}\t{text(r.randint(0, 30))}"
        else:
            body = text(r.choice([0, 1, 3, 5, 20, 80, 200]))
        rows.append((i * 3, body, r.choice(["a", "b", "c", None])))
    rows += [(1, None, "a"), (4, "", "b"), (7, "  \n ", None), (10, text(5000), "b")]
    r.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(invented(), SCHEMA).withColumnRenamed("source", "source").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: text or "" for i, text, _ in invented()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text("ab' .,!<|>\x01É́\n1")), max_size=5))
def test_words_and_tokens_equal_direct_ones(rows):
    column = pa.array(rows, pa.string())
    found = []
    for words in words_of(column):
        bounds = words.bounds()
        found += [[bytes(words.data[a:b]).decode() for a, b in zip(words.starts[x:y], words.ends[x:y])]
                  for x, y in zip(bounds[:-1], bounds[1:])]
    assert found == [re.findall(WORD_PATTERN, x or "") for x in rows]
    direct = Tokenizer.from_file(tokenizer_path())
    got = {first + i: ids[starts[i]:starts[i + 1]].tolist()
           for first, ids, starts in ENCODER.encode(column, 1) for i in range(len(starts) - 1)}
    assert got == {i: direct.encode(x or "", add_special_tokens=False).ids + [1] for i, x in enumerate(rows)}


ENCODER = WordEncoder(tokenizer_path())


def test_equal_windows_have_equal_hashes():
    words = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    for length in (1, 2, 5, 7, 50):
        found = {}
        for i, value in enumerate(window_hashes(words, length)):
            assert found.setdefault(int(value), tuple(words[i:i + length])) == tuple(words[i:i + length])
        assert len(found) == len({tuple(words[i:i + length]) for i in range(401 - length)})


@pytest.mark.parametrize("cell_weight", [1 << 19, 2_000])
def test_near_duplicates_equal_all_pairs(documents, texts, monkeypatch, cell_weight):
    monkeypatch.setattr(shingles, "CELL_WEIGHT", cell_weight)
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD_PATTERN, text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: set() for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9:
            links[a].add(b)
            links[b].add(a)
    expected = {}
    for start in sorted(texts):
        queue = [start]
        while queue:
            i = queue.pop()
            if i not in expected:
                expected[i] = start
                queue += links[i]
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in shingles.near_duplicates(documents).collect()}
    assert found == {i: (len(links[i]), expected[i]) for i in texts}


def test_bands_reach_the_recall():
    bands, rows = shingles.choose_bands(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999 and bands * rows <= 128
    with pytest.raises(ValueError):
        shingles.choose_bands(0.2, 0.9999, max_hashes=4)


def test_passages_equal_a_scan_of_all_windows(documents, texts):
    length, first, expected = 10, {}, {}
    for i in sorted(texts):
        words = re.findall(WORD_PATTERN, texts[i])
        keep = [True] * len(words)
        for k in range(len(words) - length + 1):
            if first.setdefault(tuple(words[k:k + length]), i) != i:
                keep[k:k + length] = [False] * length
        expected[i] = keep.count(False), " ".join(w for w, k in zip(words, keep) if k)
    summary, changed = passages.shared_passages(documents, length)
    changed = {r["doc_id"]: (r["n_removed"], r["text"]) for r in changed.collect()}
    for row in summary.collect():
        i, words = row["doc_id"], re.findall(WORD_PATTERN, texts[row["doc_id"]])
        assert bytes(row["digest"]) == hashlib.sha256(" ".join(words).encode()).digest()
        whole = row["copy_of"] is not None and len(words) >= length
        found = (len(words), "") if whole else changed.get(i, (0, " ".join(words)))
        assert found == expected[i], i


def test_shards_hold_every_id(spark, documents, texts):
    path = tokenizer_path()
    direct, at = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in wavelet.shard_round_trip(documents, path, 1, shard_tokens=900).collect()}
    assert set(found) == set(texts)
    for i in sorted(texts):
        ids = direct.encode(texts[i], add_special_tokens=False).ids + [1]
        row = found[i]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


@pytest.mark.parametrize("ids", [[], [0], [5, 5, 5], np.random.default_rng(2).integers(0, 300, 500).tolist(),
                                 np.random.default_rng(3).integers(0, 9, 2_500).tolist()])
def test_wavelet_matrix_answers(ids):
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids
    assert [matrix.access(i) for i in range(len(ids))] == ids
    for token in {*ids[:20], 7, 100_000}:
        assert matrix.positions(token) == [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, len(ids) // 2) == ids[:len(ids) // 2].count(token)


def test_packing_places_every_piece_once(documents, texts):
    pieces = packing.token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 0, 256)
    rows = packing.pack(pieces, 256).collect()
    assert len(rows) == pieces.count() and {r["doc_id"] for r in rows} == set(texts)
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 256
    # Best fit on the sorted lengths, piece by piece, as a yardstick.
    room = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        fits = [i for i, x in enumerate(room) if x >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(256 - length)
    assert len(ends) <= len(room) * 1.03 + 1


def test_packing_repeated_rows_and_an_empty_table(spark):
    pieces = spark.createDataFrame([(1, 0, 3)] * 5 + [(None, 0, 2)], "doc_id long, piece int, length long")
    places = {(r["sequence_id"], r["offset"]) for r in packing.pack(pieces, 4).collect()}
    assert len(places) == 6
    assert packing.pack(pieces.limit(0), 4).count() == 0


def test_mix_follows_the_weights(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA), (5.0, 2.0, 1.0)).collect()
    assert plan and sorted(map(str, plan)) == sorted(
        map(str, mixing.mix_plan(spark.createDataFrame(rows[::-1], SCHEMA), (5.0, 2.0, 1.0)).collect()))
    size, target, taken = {}, {}, {}
    for r in plan:
        assert 0 <= r["times"] <= 3
        size[r["source"]] = size.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["times"]
        target[r["source"]] = r["target"]
    # Weights are 5, 2 and 1 for a, b and c and 5 for the null source.
    left, open_, expected = sum(size.values()), dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}
    while True:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if share * w > 3 * size[s]]
        if not full:
            break
        for s in full:
            expected[s] = 3 * size[s]
            left -= expected[s]
            del open_[s]
    expected |= {s: share * w for s, w in open_.items()}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 7 for s in size)


def test_mix_repeats_rows_and_keeps_columns(spark):
    rows = [(1, "a b c", "x", 9), (1, "a b c", "x", 8), (None, "d", None, 7), (3, None, "x", 6)]
    docs = spark.createDataFrame(rows, SCHEMA + ", row int")
    mixed = mixing.mix(docs, (1.0,))
    assert mixed.columns == docs.columns
    assert {r["row"] for r in mixed.collect()} <= {7, 8, 9}
    assert mixing.mix(docs.limit(0), (1.0,)).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert shingles.near_duplicates(empty).count() == 0
    assert [x.count() for x in passages.shared_passages(empty)] == [0, 0]
    assert wavelet.shard_round_trip(empty, tokenizer_path(), 1).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(5, text, "a"), (5, text, "a"), (9, text, "a"), (None, text, "a")], SCHEMA)
    found = sorted((r["doc_id"] or -1, r["n_links"], r["class_id"]) for r in shingles.near_duplicates(docs).collect())
    assert found == [(-1, 0, None), (5, 2, 5), (5, 2, 5), (9, 2, 5)]
    summary, changed = passages.shared_passages(docs)
    assert sorted((r["doc_id"] or -1, r["copy_of"]) for r in summary.collect()) == [
        (-1, None), (5, None), (5, None), (9, 5)]
    assert changed.count() == 0
