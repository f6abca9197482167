"""Operators on documents against brute force, planted cases and held-out labels; all texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendlens.llm import decontamination, language_id, mixing, near_duplicates, quality

SCHEMA = "doc_id long, text string, source string, id string"
ODD = [(900, None, None, "x"), (901, "", "a", "x"), (902, " \n\t", "b", None), (903, "word", None, "y"), (904, "word", "a", "y")]


def words(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def corpus_dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_near_duplicates_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        base = words(rng, 80).split()
        rows.append((i * 10, " ".join(base), "a", "x"))
        for k in range(1, rng.randrange(5)):
            for at in rng.sample(range(80), k * 2):
                base[at] = f"new{rng.randrange(10 ** 6)}"
            rows.append((i * 10 + k, " ".join(base), "a", "x"))
    rows += ODD + [(950, "A b  C", "a", "x"), (951, "a B\nc", "a", "x")]
    sets = {}
    for i, text, _, _ in rows:
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs, shingle_words=2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if group[i] == i)


def test_near_duplicates_among_texts_of_shared_clauses(spark, monkeypatch):
    # Most texts are alike, few by 80 %, and no text is close to many others.
    has = np.random.default_rng(8).random((1200, 100)) < 0.8
    shared, sizes = has.astype(int) @ has.T, has.sum(axis=1)
    near = 100 * shared >= 80 * (sizes[:, None] + sizes - shared)
    group = np.arange(len(has))
    while (group != (lowest := np.where(near, group, len(has)).min(axis=1))).any():
        group = lowest
    docs = spark.createDataFrame([(i, " ".join(f"clause{c}" for c in np.flatnonzero(row)), "a", "x") for i, row in enumerate(has)], SCHEMA)
    for part in (near_duplicates.PART_SHINGLES, 5000):
        monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
        found = {r.id: r.component for r in near_duplicates.near_duplicate_groups(docs, shingle_words=1).collect()}
        assert found == dict(enumerate(group.tolist()))


def test_repeated_rows_stay_once(spark):
    docs = spark.createDataFrame([(1, "a b c", "a", "x"), (1, "a b c", "a", "x"), (2, None, None, "x"), (2, None, None, "x"),
                                  (None, "d e f", "a", "x"), (1, "other words", "a", "x")], SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "d e f"), (1, "a b c"), (1, "other words"), (2, "")]


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(12)
    copied, other, third = words(rng, 60), words(rng, 60), words(rng, 60)
    rows = [(1, copied), (2, copied + " end"), (2, other), (3, third), (4, other + " end"), (4, third + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.keep_one_of_each(docs).collect())) == sorted([rows[0], rows[2], rows[3]])


def test_stragglers_of_a_large_bucket_are_linked(spark, monkeypatch):
    # One large component, and sets that link only with each other or with a late member of it.
    rng = random.Random(13)
    base = [f"w{i}" for i in range(200)]
    texts = [base[:190] + [f"a{i}"] for i in range(150)] + [base[:150] + [f"b{k}x{j}" for j in range(k % 3, 20)] for k in (1, 1, 2, 3)]
    rng.shuffle(texts)
    sets = [set(t) for t in texts]
    near = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    group = np.arange(len(sets))
    while (group != (lowest := np.where(near, group, len(sets)).min(axis=1))).any():
        group = lowest
    members = spark.createDataFrame([(9, i) for i in range(len(texts))], "bucket long, rep long")
    names = sorted(set().union(*sets))
    table = spark.createDataFrame([(i, bytearray(np.array(sorted(names.index(w) for w in s), np.uint64).tobytes())) for i, s in enumerate(sets)],
                                  "rep long, shingles binary")
    most = np.bincount(group).argmax()
    known = spark.createDataFrame([(int(i), int(most)) for i in np.flatnonzero(group == most)[5:]], "rep long, component long")
    for part in (near_duplicates.PART_SHINGLES, 4000):
        monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
        more = near_duplicates.remaining_links(members, known, table, 80)
        links = known.toDF("low", "high").union(more)
        found = {r.node: r.component for r in near_duplicates.connected_components(links, "low", "high").collect()}
        assert [found.get(i, i) for i in range(len(texts))] == group.tolist()


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edited_benchmark_items_are_found_and_clean_texts_stay(spark):
    rng = random.Random(2)
    items = [words(rng, 40) for _ in range(20)]
    edited = items[1][:50] + "X" + items[1][51:100] + items[1][102:]
    rows = [(1, words(rng, 300) + " " + items[0].upper() + " " + words(rng, 9), "a", "x"), (2, edited, "a", "x"),
            (3, words(rng, 500), "a", "x"), (4, items[2][:len(items[2]) // 2], "a", "x"),
            (5, items[3][4:] + " " + words(rng, 50), "a", "x"), *ODD]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (None, "")], "item_id long, text string")
    blocks = decontamination.passage_blocks(benchmark, block_bytes=2000)
    assert len(blocks) > 1
    found = docs.select("doc_id", "text", F.explode(decontamination.passages_in(F.col("text"), blocks)).alias("p")).collect()
    assert sorted((r.doc_id, r.p.item_id, r.p.edits) for r in found) == [(1, 0, 0), (2, 1, 3), (5, 3, 4)]
    exact = next(r for r in found if r.doc_id == 1)
    assert exact.text[exact.p.start:exact.p.end].lower() == items[0]
    clean = decontamination.keep_uncontaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 900, 901, 902, 903, 904]
    assert decontamination.keep_uncontaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_passages_in_capitals_are_found_in_any_alphabet(spark):
    passage = "Éai éonleeau pour an éonqueê aivi, éenaitre öäü ñoño żółć łąka привет мир"
    found = decontamination.PassageIndex([7], [decontamination.plain_bytes(passage)], 0.06).find("İé " + passage.upper() + " END")
    assert found == [(7, 3, 3 + len(passage), 0)]


def test_mix_takes_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b", "a", "x"), (1, "c d", "a", "x"), (1, "c d", "a", "x"), (1, "e f g", None, "x")], SCHEMA)
    taken = [(r.doc_id, r.text) for r in mixing.mix(docs, budget=2.0).collect()]
    assert sorted(taken, key=str) == sorted([(r.doc_id, r.text) for r in docs.collect()] * 2, key=str)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randrange(1, 60)), "abc"[min(2, i % 5)], "x") for i in range(800)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    shares = mixing.fair_shares(docs).withColumn("taken", F.col("size") * F.size("finish"))
    got = shares.collect()
    assert {r.id: r.size for r in got} == {i: len((t or "").split()) for i, t, _, _ in rows}
    assert all(r.taken <= 2 * r.size for r in got)
    total = sum(r.size for r in got)
    by_source = {r.source: (r.source_size, r.target, r.t) for r in
                 shares.groupBy("source").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                              F.sum("taken").alias("t")).collect()}
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * total)
    for size, target, taken in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 60
    order = lambda df: [(r.doc_id, r.mix_time) for r in df.collect()]
    first = order(mixing.mix(docs))
    assert first == order(mixing.mix(docs.repartition(5))) and [t for _, t in first] == sorted(t for _, t in first)
    assert mixing.fair_shares(docs.limit(0)).count() == 0


def test_language_of_unseen_documents(spark):
    found = language_id.document_languages(spark, corpus_dir("sf0.01"))
    truth = spark.read.parquet(corpus_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    score = found.where("held_out").join(truth.where("lang is not null"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert score > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([*ODD, (1, "12 34 !?", "a", "x")], SCHEMA)
    model = language_id.ByteConvNet(["aa", "bb"])
    got = {r.doc_id: (r.l.lang, r.l.score) for r in docs.select("doc_id", language_id.language_of(F.col("text"), model).alias("l")).collect()}
    assert all(got[i] == ("und", 0.0) for i in (1, 900, 901, 902)) and got[903][0] in ("aa", "bb")
    assert language_id.train_language_model(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert language_id.keep_identified(docs, None).count() == 0


def test_quality_of_unseen_documents(spark):
    found = quality.document_quality(spark, corpus_dir("sf0.01"))
    labels = spark.read.parquet(corpus_dir("sf0.01") + "/labels.parquet")
    good, bad = (r[0] for r in found.where("held_out").join(labels, "doc_id").where("quality is not null").groupBy("quality").agg(
        F.avg("score").alias("s")).orderBy(F.desc("quality")).select("s").collect())
    assert good > bad + 0.3
    assert found.where("score is null or score < 0 or score > 1 or predicted != cast(score >= 0.7 as int)").count() == 0


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    labelled = docs.withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    model = quality.train_quality_model(labelled)
    scores = [r.s for r in docs.select(quality.quality_of(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.train_quality_model(labelled.limit(0)) is None


def test_quality_model_with_partitions_that_hold_no_labelled_row(spark):
    # Four partitions, of which the filter leaves only the first with rows.
    rows = spark.range(0, 40, 1, 4).where("id < 8").selectExpr(
        "id as doc_id", "if(id % 2 = 1, 'good plain words here', '### $$$ !!!') as text", "cast(id % 2 as int) as quality")
    assert quality.train_quality_model(rows) is not None


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    base = corpus_dir("sf0.001")
    docs = spark.read.parquet(base + "/documents.parquet")
    result = corpus_pipeline.run(spark, base)
    assert set(docs.columns) < set(result.columns)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
