"""Vector and word searches against brute force, on made-up vectors and texts."""

from __future__ import annotations

import math
import random
import re

import pytest

from dockflow.llm import inner_products, lexical_search
from dockflow.llm.inner_products import top_inner_products
from dockflow.llm.lexical_search import rank_documents


def best_products(queries, vectors, k):
    usable = lambda rows: [(i, v) for i, v, *_ in rows if i is not None and v is not None and None not in v]
    asked = {}
    for i, v in usable(queries):
        asked[i] = min(v, asked.get(i, v))
    out = set()
    for query, own in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable(vectors) if i != query)
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def made_up_vectors(n, scale, seed):
    """Made-up vectors of very different lengths, in clusters, with copies, ties and unusable ones."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(n):
        length = scale * draw.choice([1, 1, 5, 40])
        rows.append((i, [round(length * (x + draw.gauss(0, 0.1))) for x in draw.choice(centres)], "clash", 1))
    rows += [(n + i, rows[7][1], "clash", 1) for i in range(20)]
    return rows + [(n + 30, None, "", 1), (n + 31, [1, None], "", 1), (None, [9] * 8, "", 1), (n + 32, [], "", 1), (n + 33, [10**3] * 3, "", 1), rows[3]]


@pytest.mark.parametrize("scale", [3, 200, 10**7])
@pytest.mark.parametrize("numbers", [1 << 20, 900])
def test_top_products_match_brute_force(spark, monkeypatch, scale, numbers):
    monkeypatch.setattr(inner_products, "TILE_NUMBERS", numbers)
    monkeypatch.setattr(inner_products, "BUCKET", 64)
    rows = made_up_vectors(600, scale, scale)
    columns = "vec_id long, vector array<long>, share string, score int"
    vectors = spark.createDataFrame(rows, columns)
    queries = [r for r in rows if r[0] is not None and r[0] % 10 == 0] + [(632, [], "", 1)]
    found = top_inner_products(spark.createDataFrame(queries, columns), vectors, 4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(best_products(queries, rows, 4))


def test_no_vectors(spark):
    rows = spark.createDataFrame([(1, [2])], "vec_id long, vector array<long>")
    assert top_inner_products(rows, rows.limit(0)).count() == top_inner_products(rows.limit(0), rows).count() == top_inner_products(rows, rows).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def best_documents(docs, items, k):
    held = [(i, terms_of(text)) for i, text, *_ in docs]
    held = [(i, t) for i, t in held if t]
    N, L = len(held), sum(len(t) for _, t in held)
    sets = [set(t) for _, t in held]
    wanted = {}
    for item, text, *_ in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * N + 2) / (2 * sum(t in s for s in sets) + 1))) for t in terms}
        scored = []
        for doc, own in held:
            m = 100 - 50 + (50 * len(own) * N) // L
            counts = {t: own.count(t) for t in terms & set(own)}
            scored.append((-sum(weight[t] * ((10**9 * n) // (1000 * n + 20 * m)) for t, n in counts.items()), doc is None, doc or 0))
        out += [(item, rank, None if no_id else doc, -score) for rank, (score, no_id, doc) in enumerate(sorted(scored)[:k], 1) if score]
    return out


@pytest.mark.parametrize("wave", [1 << 20, 100])
def test_ranked_documents_match_brute_force(spark, monkeypatch, wave):
    monkeypatch.setattr(lexical_search, "WAVE_WORDS", wave)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    draw = random.Random(4)
    words = ["".join(draw.choice("abcÉé12") for _ in range(draw.randint(1, 3))) for _ in range(200)]
    text = lambda n: "".join(draw.choice(words[: draw.choice([5, 40, 200])]) + draw.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    docs = [(i, text(draw.choice([0, 3, 20, 150])), "clash", 1) for i in range(400)]
    docs += [(1000 + i, docs[9][1], "", 1) for i in range(9)] + [(500, None, "", 1), (None, docs[8][1], "", 1), (None, docs[8][1], "", 1), docs[9], (501, "-- ", "", 1)]
    items = [(i, text(draw.choice([2, 12, 150])), "clash") for i in range(25)] + [(30, None, ""), (31, "", ""), (None, "a B1", ""), (3, "b b", "")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, terms string, score int").repartition(5)
    benchmark = spark.createDataFrame(items, "item_id long, text string, size string")
    by_place = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert by_place(rank_documents(documents, benchmark, 7).collect()) == by_place(best_documents(docs, items, 7))
    assert rank_documents(documents.limit(0), benchmark).count() == rank_documents(documents, benchmark.limit(0)).count() == 0
