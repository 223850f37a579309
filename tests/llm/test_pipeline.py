"""The stages from raw documents to shards, on made-up texts with columns whose names the stages use themselves."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest

import corpus_pipeline
from dockflow.llm import mixing, quality, sharding

WORDS = "the of and to a in is that it for river town hill winter field water garden museum coast mill sheep bank farmer visit night road".split()
CLASHES = ["target", "source_size", "size", "key", "taken", "_copy", "kept", "row", "input_row", "document", "_slot", "slot", "cut", "passes", "n_words", "n"]
COLUMNS = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES)


def prose(seed: int, n: int = 80) -> str:
    """Made-up English with the usual share of common words."""
    draw = random.Random(seed)
    common, rare = WORDS[:10], [w + draw.choice(["", "s", "ed", "er"]) for w in WORDS[10:]]
    return " ".join(draw.choices(common, [6, 3, 3, 2.6, 2.2, 1.9, 1.1, 1, 0.9, 0.9])[0] if draw.random() < 0.25 else draw.choice(rare) + str(draw.choice("abcdefgh")) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(60)]
    texts += [texts[0], texts[1] + " end", "#% " * 90, "short", None, ""]
    held = [(i if i % 7 else None, t, "en", "ab"[i % 2] if i % 5 else None, *CLASHES) for i, t in enumerate(texts)]
    return spark.createDataFrame([*held, held[5]], COLUMNS).repartition(3)


@pytest.fixture()
def folder(spark, scratch_dir, docs):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, prose(9, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_stage_passes_other_columns_through(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        found, none = stage(spark, docs, folder), stage(spark, docs.limit(0), folder)
        assert found.columns == none.columns == (docs.columns if name != "shards" else [*docs.columns, "shard"])
        assert none.count() == 0
        given = {tuple(r) for r in docs.collect()}
        assert found.count() and all(tuple(r)[: len(docs.columns)] in given for r in found.collect())


def test_whole_pipeline(spark, docs, folder):
    placed = corpus_pipeline.run(spark, folder).collect()
    texts = Counter(r.text for r in placed)
    assert prose(9) not in texts and "short" not in texts and None not in texts
    assert not (prose(1) in texts and prose(1) + " end" in texts)
    assert all(1 <= n <= 2 for n in texts.values()) and {r.shard for r in placed} <= set(corpus_pipeline.SHARDS)


def test_filters_on_verdicts_are_planned_fast(docs):
    began = time.time()
    kept = quality.score_quality(docs.select("doc_id", "text", "lang")).where("kept and n_words > 10")
    assert 0 < kept.count() < docs.count()
    assert time.time() - began < 30


def test_mixed_documents_meet_targets(spark):
    """One row stands for a third of all rows; whole documents come near each source's target."""
    draw = random.Random(5)
    held = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "b", "c", None])) for i in range(900)] + [(1000, "w w w", "c")] * 450
    docs = spark.createDataFrame(held, "doc_id long, text string, source string")
    taken, copies = Counter(), Counter()
    for r in mixing.repeat_documents(docs).collect():
        taken[r.source] += len(r.text.split())
        copies[r.doc_id] += 1
    for r in mixing.mix_sources(docs).select("source", "target").distinct().collect():
        assert abs(taken[r.source] - r.target) <= 15
    assert all(n <= 2 for i, n in copies.items() if i < 1000)
    assert rows(mixing.repeat_documents(docs.repartition(7))) == rows(mixing.repeat_documents(docs))


def test_written_shards_hold_every_document(spark, docs, scratch_dir):
    path = f"{scratch_dir}/shards"
    sharding.write_shards(docs, path, ["x", "y", "z"], files_per_shard=2)
    stored = spark.read.parquet(path)
    assert rows(stored.select(docs.columns)) == rows(docs)
    assert rows(stored.select("doc_id", "shard")) == rows(sharding.assign_shards(docs, ["x", "y", "z"]).select("doc_id", "shard"))
