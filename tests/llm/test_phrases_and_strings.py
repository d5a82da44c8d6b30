"""Collocations, repeated strings and hard negatives against plain statements of their rules, on invented rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depthflow.llm import negatives, phrases, queries, suffixes
from depthflow.llm.words import words_of

DOCUMENTS = "doc_id long, text string, lang string, phrase string, digest int, row int"


def documents(spark, rows):
    """A table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, "x", 1, None) for i, text, lang in rows], DOCUMENTS)


def test_a_word_has_one_hash_wherever_it_stands():
    for texts in (["new"], [" \t new"], ["new", " new"], ["", "\nnew old new"]):
        hashes = {int(h) for words in words_of(pa.array(texts))
                  for a, b, h in zip(words.starts, words.ends, words.hashes) if bytes(words.data[a:b]) == b"new"}
        assert hashes == {int(next(words_of(pa.array(["new"]))).hashes[0])}


# -- collocations --------------------------------------------------------------

def plain_collocations(rows, least, longest, top, covered):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]", piece) if w]
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    found[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        scored = []
        for p, a in frequent.items():
            if longer[p] and 100 * longer[p] >= covered * a:
                continue
            score, cut = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def phrase_rows():
    r = random.Random(3)
    words = ["Salt", "and", "pepper", "NEW", "york", "city", "é", "hall", " of ", "x" * 300]
    rows = [(i, "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", "\n", ". ", ";", "\x0b"])
                        for _ in range(r.randrange(120))), r.choice(["en", "fr", None, "und", ""])) for i in range(120)]
    rows += [(500, None, "en"), (501, "", "fr"), (502, " \n . ", "de"), (None, "new york city hall", None)]
    rows += [(503, "salt and pepper", "en")] * 40
    return rows + [(504, "new york " * 20_000, "en")]


@pytest.mark.parametrize("least, top", [(8, 2_000), (4, 7)])
def test_collocations_equal_a_plain_count(spark, least, top):
    rows = phrase_rows()
    found = phrases.collocations(documents(spark, rows), least, longest=4, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, least, 4, top, 80)


def test_a_full_filter_changes_no_collocation(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_BITS", 7)
    monkeypatch.setattr(phrases, "MOST_BITS", 7)
    rows = phrase_rows()
    found = phrases.collocations(documents(spark, rows), 6)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 6, 4, 2_000, 80)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, [(1, None, None)]).limit(0)).collect() == []
    assert phrases.collocations(documents(spark, [(1, None, None)])).collect() == []


# -- repeated strings ----------------------------------------------------------

def plain_removal(rows, length):
    raw = [(i, (text or "").encode()) for i, text, _ in rows]
    starts = Counter(b[j:j + length] for _, b in raw for j in range(len(b) - length + 1))
    out = []
    for i, b in raw:
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - length + 1):
            if starts[b[j:j + length]] > 1:
                gone[j:j + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(gone[k] and (k == 0 or not gone[k - 1]) for k in range(len(b)))
        out.append((i, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def repeated_rows():
    r = random.Random(5)
    prose = lambda n: "".join(r.choice("abcdéf ") for _ in range(n))
    shared = [prose(n) for n in (150, 198, 200, 201, 240, 300, 650)]
    rows = [(i, "".join(prose(r.randrange(150)) + r.choice(shared) for _ in range(r.randrange(5))), "en")
            for i in range(60)]
    whole = prose(900)
    rows += [(100, whole, "en"), (101, whole, "en"), (102, whole[100:700] + "!", "fr"), (103, whole, None)]
    rows += [(104, "short copy", "en"), (105, "short copy", "en"), (106, "a" * 199, "en"), (107, "b" * 201, "en")]
    rows += [(108, "=-" * 700, "en"), (109, shared[4] * 3, "en"), (110, None, "en"), (111, None, "en"), (112, "", "en")]
    rows += [(113, prose(400), "en"), (113, prose(400), "en"), (114, shared[5] + "?", "en"), (114, shared[5] + "?", "en")]
    return rows + [(None, shared[6] + "1", "en"), (None, "2" + shared[6], "en"), (115, prose(700_000) + shared[2], "en")]


@pytest.mark.parametrize("common, run", [(2_000, 100_000), (2, 40)])
def test_repeated_strings_equal_a_plain_search(spark, tmp_path, monkeypatch, common, run):
    monkeypatch.setattr(suffixes, "COMMON", common)
    monkeypatch.setattr(suffixes, "RUN_SUFFIXES", run)
    monkeypatch.setattr(suffixes, "BUCKET_SUFFIXES", 50)
    rows = repeated_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_text_removal(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == plain_removal(rows, 200)


def test_repeated_strings_of_an_empty_table(spark, tmp_path):
    documents(spark, [(1, "a", "en")]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.repeated_text_removal(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5])
def test_merged_runs_are_sorted_and_know_what_neighbours_share(n_runs):
    r = random.Random(n_runs)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randrange(9))) for _ in range(r.randrange(30)))
            for _ in range(n_runs)]
    merged = list(suffixes.merge_runs([suffixes.front_code(x) for x in runs]))
    strings = [x for *_, x in merged]
    assert strings == sorted(sum(runs, []))
    assert all(runs[run][place] == text for run, place, _, text in merged)
    assert [n for _, _, n, _ in merged][1:] == [suffixes.shared_length(a, b) for a, b in zip(strings, strings[1:])]


def test_drawn_pseudonym_keys_last_for_the_application(spark):
    assert queries.pseudonym_key(spark) == queries.pseudonym_key(spark) and len(queries.pseudonym_key(spark)) == 64
    with queries.setting(spark, "depthflow.pseudonym.key", "mine"):
        assert queries.pseudonym_key(spark) == "mine"
    assert spark.conf.get("depthflow.pseudonym.key", None) is None


# -- hard negatives ------------------------------------------------------------

def plain_negatives(rows, every, positives, negatives):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, anchor, label in rows:
        if i % every:
            continue
        scored = sorted((-int(v @ anchor), j, other == label) for j, v, other in rows
                        if j != i and len(v) == len(anchor))
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            fits = [x for x in scored if not x[2] and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            out += [(i, positive, k, j, -p, -n) for k, (n, j, _) in enumerate(fits, 1)]
    return sorted(out)


def vector_rows(dim=70):
    r = np.random.default_rng(8)
    centres = r.standard_normal((6, dim)) / dim ** 0.5
    rows = [(i, (centres[i % 6] + r.standard_normal(dim) / dim ** 0.5).astype(np.float32).tolist(), i % 5) for i in range(900)]
    rows += [(900 + i, rows[20][1], i % 5) for i in range(30)]
    rows += [(2_000 + i, r.standard_normal(3).tolist(), i % 2) for i in range(12)]
    bad = [None, [], [float("nan")] * dim, [float("inf")] * dim, [None] * dim]
    return rows + [(3_000 + 10 * i, v, 1) for i, v in enumerate(bad)] + [
        (3_100, rows[0][1], None), (None, rows[0][1], 1), (3_110, [0.0] * dim, 2), (3_120, [0.0] * dim, 3)]


@pytest.mark.parametrize("chunk", [16_384, 9])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(negatives, "CHUNK_ANCHORS", chunk)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    rows = vector_rows()
    table = spark.createDataFrame([(*x, 0) for x in rows], "vec_id long, embedding array<float>, label int, dim int")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10, 5, 10)
    repeated = negatives.hard_negatives(table.union(table.where("vec_id < 50")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, repeated.collect())) == plain_negatives(rows, 10, 5, 10)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_intervals_hold_the_score_and_drop_most_rows():
    r = np.random.default_rng(1)
    vectors = np.floor(256 * r.standard_normal((4_000, 64)) / 8).astype(np.int64)
    anchor = vectors[0] + np.floor(20 * r.standard_normal(64)).astype(np.int64)
    n = len(vectors)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n), pa.int64()), pa.array([0] * n, pa.int32()), pa.array([64] * n, pa.int32()),
         pa.array(vectors.tolist(), pa.list_(pa.int64()))], ["vec_id", "label", "dim", "vector"])
    coded, = negatives._encode(iter([batch]))
    codes = np.frombuffer(b"".join(coded.column("codes").to_pylist()), np.uint64).reshape(n, negatives.CODES, -1)
    aligned, residual = (negatives._matrix(coded.column(c), np.float64) for c in ("aligned", "residual"))
    left = negatives._survivors(negatives.Estimator(anchor), codes, aligned, residual, np.arange(n),
                                np.array([-np.inf]), np.array([np.inf]), 10)
    best = np.argsort(-(vectors @ anchor), kind="stable")[:10]
    assert set(best) <= set(left) and len(left) < n / 4
