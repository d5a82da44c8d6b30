"""Vector search, trained models, pseudonyms and the pipeline on small invented rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depthflow.llm import languages, neighbours, pivots, pseudonyms, toxicity
from depthflow.llm.components import components

VECTORS = "vec_id long, embedding array<float>, label int"


def odd_vectors():
    """Clustered vectors with copies, and some that have no direction or no label."""
    r = np.random.default_rng(4)
    centres = r.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.15 * r.standard_normal(16)).astype(np.float32).tolist(), i % 12 % 3)
            for i in range(600)]
    rows += [(600 + i, rows[7][1], rows[7][2]) for i in range(20)]
    rows += [(700, None, 1), (701, [0.0] * 16, 1), (702, [float("nan")] * 16, 1), (703, [None] * 16, 1),
             (704, rows[7][1], None), (705, [float("inf")] + [1.0] * 15, 1), (706, [], 1), (750, [1.0, 2.0], 1)]
    return rows


def cosines(rows):
    usable = [(i, v, label) for i, v, label in rows if i < 700 or i == 704]
    units = np.array([v for _, v, _ in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return usable, units @ units.T


@pytest.mark.parametrize("cell", [2_048, 50])
def test_vector_links_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(pivots, "CELL_VECTORS", cell)
    rows = odd_vectors()
    usable, cosine = cosines(rows)
    expected = {i: 0 for i, *_ in rows}
    for a, (i, _, label) in enumerate(usable):
        expected[i] = sum(a != b and label is not None and label == other and cosine[a, b] >= 0.93
                          for b, (_, _, other) in enumerate(usable))
    found = pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == len(rows)
    assert all(r["n_links"] <= expected[r["vec_id"]] for r in found)
    assert sum(r["n_links"] for r in found) >= 0.99 * sum(expected.values())
    least = {i: i for i, *_ in rows}
    for _ in rows:
        before = dict(least)
        for a, (i, _, label) in enumerate(usable):
            if label is not None:
                least[i] = min(least[usable[b][0]] for b in np.flatnonzero(cosine[a] >= 0.93) if usable[b][2] == label)
        if least == before:
            break
    if all(r["n_links"] == expected[r["vec_id"]] for r in found):
        assert {r["vec_id"]: r["component_id"] for r in found} == least
    assert all(r["component_id"] >= least[r["vec_id"]] and r["kept"] == (r["component_id"] == r["vec_id"])
               for r in found)


def test_pivot_lists_part_unlike_vectors_and_keep_near_ones_together(spark):
    r = np.random.default_rng(8)
    units = r.standard_normal((3_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    aside = r.standard_normal((1_000, 64))
    aside -= (aside * units[:1_000]).sum(axis=1, keepdims=True) * units[:1_000]
    near = 0.931 * units[:1_000] + (1 - 0.931 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    points = pivots.choose_pivots(units, pivots.pivot_count(len(units)))
    lists = pivots.list_numbers(units, points, 10)
    _, members = np.unique(lists, return_counts=True)
    assert (members * (members - 1)).sum() < 0.02 * len(units) ** 2
    found = [len(np.intersect1d(a, b)) > 0 for a, b in zip(lists, pivots.list_numbers(near, points, 10))]
    assert np.mean(found) >= 0.998

    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate((units[:1_000], near)))]
    result = {x["vec_id"]: x for x in pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert sum(result[i + 1_000]["component_id"] == i and result[i]["n_links"] == 1 for i in range(1_000)) >= 995


def test_vectors_that_share_an_id_are_compared_one_by_one(spark):
    rows = [(1, [1.0, 0.0, 0.0], 1), (1, [0.0, 1.0, 0.0], 1), (2, [1.0, 0.1, 0.0], 1), (3, [0.0, 0.1, 1.0], 1)]
    found = pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["vec_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert {r["n_links"] for r in found if r["vec_id"] == 2} == {1}


def test_vectors_of_rare_lengths_are_linked(spark, monkeypatch):
    monkeypatch.setattr(pivots, "SAMPLE_VECTORS", 50)
    pair = [(1, [1.0, 0.0, 0.1], 1), (2, [1.0, 0.1, 0.0], 1)]
    for rows in (pair, pair + odd_vectors()[10:500]):
        found = {r["vec_id"]: r for r in pivots.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
        assert [(found[i]["n_links"], found[i]["component_id"]) for i in (1, 2)] == [(1, 1), (1, 1)]


def test_nearest_vectors_find_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    rows = odd_vectors()
    usable, cosine = cosines(rows)
    found = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids = np.array([i for i, *_ in usable])
    hits = total = 0
    for a in np.flatnonzero((ids % 50 == 0)):
        scores = np.where(ids == ids[a], -9, cosine[a])
        best = set(ids[np.lexsort((ids, -scores))[:5]])
        mine = got[int(ids[a])]
        assert len(mine) == 5 and [s for _, s in mine] == sorted((s for _, s in mine), reverse=True)
        hits, total = hits + len(best & {i for i, _ in mine}), total + 5
    assert hits / total >= 0.9


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert pivots.near_duplicate_vectors(empty).count() == 0
    assert neighbours.nearest(empty, F.col("vec_id") % 50 == 0).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 70), (39, 3)]
    found = {r["node"]: r["component"] for r in components(
        spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, *range(5, 40)]}}


def invented_languages():
    """Two made-up languages that differ in their letters, with rows that say nothing."""
    r = random.Random(3)
    make = lambda letters: " ".join("".join(r.choices(letters, k=4)) for _ in range(40))
    rows = [(i, make("abcde") if i % 2 else make("cdefg"), "xx" if i % 2 else "yy") for i in range(200)]
    return rows + [(900, None, "xx"), (901, "12 %%", "xx"), (902, "", None), (903, "abab", None)]


def test_languages_of_held_out_texts(spark):
    docs = spark.createDataFrame(invented_languages(), "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id % 3 <> 1"))
    found = {r["doc_id"]: r for r in languages.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] for i in range(200))
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert (model.weights == 0).mean() > 0.5
    nothing = languages.train(docs.limit(0))
    assert {r["lang_pred"] for r in languages.predict(docs, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    # Invented texts; "grump" and "snarl" stand for insults.
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=r.choice([1, 2, 5])))
    rows = []
    for i in range(600):
        words = [word() for _ in range(r.randint(5, 200))]
        if i % 4 == 0:
            words[r.randrange(len(words))] = r.choice(["Grump!", "snarl,"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, None, 0), (1001, "", 1), (1002, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    held_out = [(i, t) for i, _, t in rows if i % 5 == 0 and i < 1000]
    assert np.mean([(found[i] >= 0.5) == t for i, t in held_out]) >= 0.95
    assert all(found[i] < 0.5 for i in (1000, 1001, 1002))
    assert set(toxicity.score(docs, toxicity.train(docs.limit(0))).select("score").distinct().toPandas().score) == {0.5}


def test_toxicity_knows_every_word_however_few_are_in_memory(spark):
    # Invented texts; "grump" stands for an insult that is rarer than the ordinary words.
    r = random.Random(6)
    word = lambda: "".join(r.choices("abcd", k=2))
    rows = [(i, " ".join([word() for _ in range(r.randint(0, 30))] + ["grump"] * (i % 5 == 0)), int(i % 5 == 0))
            for i in range(200)] + [(None, "ab grump", 1), (7, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = [sorted((r["doc_id"] or -1, r["score"]) for r in toxicity.score(docs, model).collect())
              for model in (toxicity.train(docs), toxicity.train(docs, common=5))]
    assert [i for i, _ in scores[0]] == [i for i, _ in scores[1]]
    assert [x for _, x in scores[1]] == pytest.approx([x for _, x in scores[0]])
    assert all(score >= 0.5 for i, score in scores[1] if i > 0 and i % 5 == 0)


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_pseudonyms_keep_the_format_and_stay_linked(spark):
    # All values are made up for the test.
    rows = [(1, "card 4111 1111 1111 1111, mail Ann@site.example; 2024-02-29"), (2, "4111-1111-1111-1111"),
            (3, "call +1 (017) 555-7713 from 10.0.0.255."), (4, "key 9f86d081884c7d659a2feaa0c55ad015"),
            (5, "version 4.0. of 31.02.2020, 12 items"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1))
    result = pseudonyms.pseudonymise(docs, "test")
    assert result.columns == ["doc_id", "text", "found", "n_replaced"]
    found = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in result.collect()}
    card = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), mail user-\w{16}@example\.invalid; \d{4}-\d\d-\d\d",
                        found[1][0])
    assert found[1][1] == 3 and card and luhn(card[1]) % 10 == 0 and card[1] != "4111 1111 1111 1111"
    assert found[2] == (card[1].replace(" ", "-"), 1)
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} from (\d{1,3}\.){3}\d{1,3}\.", found[3][0])
    assert re.fullmatch(r"key [0-9a-f]{32}", found[4][0]) and found[4][0] != rows[3][1]
    assert found[5][0] == rows[4][1]
    assert found[6] == (None, 0) and found[7] == ("", 0)


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    # All numbers are made up for the test.
    clean = ["order 4111 1111 1111 1112 of 1234567890123", "4111111111111112"]
    cards = ["4111 1111 1111 1111 12/31", "2024 4111 1111 1111 1111", "no. 7 4111-1111-1111-1111, 4111 1111 1111 1112",
             "4111111111111111 3782 822463 10005"]
    docs = spark.createDataFrame(list(enumerate(clean + cards)), "doc_id long, text string")
    found = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(docs, "test").orderBy("doc_id").collect()]
    assert found[:2] == [(text, 0) for text in clean]
    new = re.fullmatch(r"(\d{4} \d{4} \d{4} \d{4}) 12/31", found[2][0])[1]
    assert new != "4111 1111 1111 1111" and luhn(new) % 10 == 0
    assert found[2][1] == 1 and found[3] == (f"2024 {new}", 1)
    assert found[4] == (f"no. 7 {new.replace(' ', '-')}, 4111 1111 1111 1112", 1)
    assert found[5][1] == 2 and found[5][0].startswith(new.replace(" ", "")) and "822463" not in found[5][0]


def test_phone_numbers_of_several_countries(spark):
    # All numbers are made up for the test.
    texts = ["+33 1 23 45 67 89 12 items", "+49 170 1234567", "+34 612 345 678", "+44 (0)20 7946 0018", "+4930123456",
             "+49 30 123456 4111 1111 1111 1111", "+1 017-555-7713", "1 + 33 and +5 of 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(docs, "test").orderBy("doc_id").collect()]
    assert [n for _, n in found] == [1, 1, 1, 1, 1, 2, 1, 0]
    shape = lambda text: re.sub(r"\d", "0", text)
    assert [shape(text) for text, _ in found] == [shape(text) for text in texts]
    assert all(new[:3] == old[:3] and new != old for (new, _), old in zip(found[:7], texts))
    assert found[0][0].endswith(" 12 items") and "1111 1111" not in found[5][0] and found[7][0] == texts[7]


@pytest.mark.parametrize("length", [2, 3, 4])
def test_digits_are_permuted(spark, length):
    numbers = spark.range(10 ** length).select(
        F.lpad(F.col("id").cast("string"), length, "0").alias("n"))
    found = numbers.select(pseudonyms.permuted_digits(F.col("n"), "k", "t").alias("n"))
    assert found.distinct().count() == 10 ** length and found.exceptAll(numbers).count() == 0


def test_dates_are_permuted(spark):
    a, b = pseudonyms.DAY_SIDES
    days = spark.range(a * b).select(F.date_format(F.date_add(
        F.lit(pseudonyms.FIRST_DAY), F.col("id").cast("int")), "yyyy-MM-dd").alias("day"))
    found = days.select(pseudonyms._date(F.col("day"), "yyyy-MM-dd", "k").alias("day"))
    assert found.exceptAll(days).count() == 0


def test_pipeline_stages(spark):
    body = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    rows = [(1, body, "en", "a"), (2, body, "en", "b"), (3, "123", "en", "a"), (4, None, None, None),
            (5, "write to someone@site.example today please", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "language", F.lit("kept"))
    columns = docs.columns
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
    found = docs.collect()
    assert {r["doc_id"] for r in found} <= {1, 5} and all("site.example" not in r["text"] for r in found)
    assert {r["language"] for r in found} <= {"kept"}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == len(found)


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 %", None), (4, None, None), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns and {r["text"] for r in found.collect()} == {"some words", "été", "x"}


def test_repeated_rows_stay_once(spark):
    text = " ".join(map(str, range(60)))
    rows = [(5, text, 1)] * 3 + [(9, text, 1), (None, text, 1), (None, text, 1), (7, "one", 1), (7, "two", 1), (8, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = corpus_pipeline.one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [
        (0, text), (0, text), (5, text), (7, "one"), (7, "two"), (8, "x")]
