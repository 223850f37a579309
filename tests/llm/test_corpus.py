"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from dockflow.llm import (
    components, decontaminate, line_runs, mixing, near_duplicates, personal_data, quality, repeated_bytes, sharding, url_filter,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def texts() -> list[str | None]:
    """Made-up texts: plain, copied, edited, nested, repeated within, empty, null and accented ones."""
    base = [made_up_words(i, 150) for i in range(6)]
    edited = [[*w[:70], "edited", *w[71:]] for w in base[:3]]
    far = [[x if i % 9 else "other" for i, x in enumerate(w)] for w in base[:2]]
    nested = base[4][:20] + base[5][20:110] + base[4][20:]
    out = [" ".join(w) for w in [*base, *edited, *far, nested, base[0], base[3][:40] * 3, ["Zwei", "Wörter"], ["é" * 150, "\n", "é" * 150]]]
    return [*out, "", "  \n ", None, "one", "ONE", "a b c d e f g h i j k l"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a" if i % 3 else None, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, row string, key string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_repeated_bytes_match_brute_force(docs, none):
    held = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    strings = Counter(t[i : i + 100] for _, t in held for i in range(len(t) - 99))
    expected = Counter()
    for doc, text in held:
        gone = set().union(*(range(i, i + 100) for i in range(len(text) - 99) if strings[text[i : i + 100]] > 1))
        left = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[doc, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest()] += 1
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert rows(repeated_bytes.remove_repeated_bytes(docs, 100), *columns) == expected
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0


def test_strings_of_a_very_common_trigger_are_counted_alike(docs, monkeypatch):
    columns = ["doc_id", "n_removed", "kept_sha256"]
    usual = rows(repeated_bytes.remove_repeated_bytes(docs, 100), *columns)
    monkeypatch.setattr(repeated_bytes, "MANY_PHRASES", 0)
    assert rows(repeated_bytes.remove_repeated_bytes(docs, 100), *columns) == usual


def test_parts_of_repeated_strings_with_a_very_common_trigger_are_found(spark, monkeypatch):
    """Made-up texts in threes: two agree from 80 bytes before a line on, the third with both from 30 bytes before it on."""
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    held, expected = [], Counter()
    for i in range(0, 90, 3):
        far, near = letters(50), letters(30) + letters(200)
        held += [letters(300) + "1" + far + near, letters(310) + "2" + far + near, letters(320) + "3" + near]
        expected.update([(i, 280), (i + 1, 280), (i + 2, 230)])
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    monkeypatch.setattr(repeated_bytes, "MANY_PHRASES", 0)
    assert rows(repeated_bytes.remove_repeated_bytes(docs), "doc_id", "n_removed") == expected


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, none, size, percent):
    held = {r.doc_id: r.text or "" for r in docs.collect()}
    sets = {}
    for doc, text in held.items():
        words = SPACED.findall(text.lower())
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    label = {d: d for d in held}
    for a, b in itertools.combinations(held, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {d: new if x == old else x for d, x in label.items()}
    found = near_duplicates.group_near_duplicates(docs, size, percent)
    assert set(rows(found, "doc_id", "n_shingles", "component_id")) == {(d, len(sets[d]), label[d]) for d in held}
    kept = [r.doc_id for r in found.where("kept").collect()]
    assert sorted(kept) == sorted(set(label.values()))
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_near_copies_that_only_meet_through_others_are_grouped(spark):
    """Each text differs from the next by a few words, from the first by many."""
    words = made_up_words(50, 300)
    chain = []
    for i in range(60):
        words = [*words[:5 * i], *made_up_words(100 + i, 5), *words[5 * i + 5 :]]
        chain.append((i, " ".join(words)))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100), (200, 200)}


def test_contamination_matches_brute_force(spark, docs, none):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    held = [(r.doc_id, r.text) for r in docs.collect()]
    items = [(1, " ".join(made_up_words(2, 150)[30:55])), (2, "one"), (10, "Zwei, wörter"), (3, None), (4, ""), (None, held[1][1][:200]), (1, "b c d")]
    windows = []
    for item, text in items:
        words = word.findall((text or "").lower())
        n = min(10, len(words))
        windows += [(words[i : i + n], item) for i in range(len(words) - n + 1) if n]
    expected = Counter()
    for doc, text in held:
        words, hit, found = word.findall((text or "").lower()), set(), set()
        for window, item in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc, len(words), len(hit), len(found), digest, bool(hit)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows(decontaminate.find_contamination(docs, benchmark), "*") == expected
    assert not decontaminate.find_contamination(docs, benchmark.limit(0)).where("contaminated").count()
    assert decontaminate.find_contamination(none, benchmark).count() == 0


def test_stages_tell_documents_apart_without_ids(spark, scratch_dir):
    """Made-up texts, some without an id and some that share one."""
    one, two, three, leaked = (" ".join(made_up_words(i, 60)) for i in range(200, 204))
    docs = spark.createDataFrame([(None, one), (None, two), (1, three), (1, three), (2, three), (None, leaked), (3, leaked + " end")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and rows(kept, "*") == Counter([(None, one), (None, two), (1, three), (3, leaked + " end")])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, scratch_dir)
    assert rows(clean, "*") == Counter([(None, one), (None, two), (1, three), (1, three), (2, three)])


def test_mix_meets_targets_exactly(spark, none):
    sizes = [("a", 7), ("a", 50), ("b", 400), ("c", 31), (None, 12), (None, 0), ("c", 300)]
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(sizes)] + [(99, "d", None)], "doc_id long, source string, text string")
    found = mixing.mix_sources(docs).collect()
    # 1200 words wanted; weights a 3, b 1, c 2, d 3, none 1; a (57), c (331) and the last (12) are soon exhausted.
    assert {r.source: r.target for r in found} == pytest.approx({"a": 114, "b": 400, "c": 662, "d": 0, None: 24}, abs=1e-6)
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        assert sum(r.taken for r in mine) == int(mine[0].target + 1e-9)
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    assert mixing.mix_sources(none).count() == 0


def test_shards_are_even_and_stay_when_one_leaves():
    shards = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(shards), sharding.lookup_table(shards[:-1])
    counts = Counter(before.tolist())
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19) / len(before)
    assert moved < 0.1


def test_every_document_gets_a_shard(docs, none):
    placed = sharding.assign_shards(docs, ["x", "y", "z"])
    assert placed.count() == docs.count() and placed.columns == [*docs.columns, "shard"]
    assert placed.groupBy("doc_id").agg({"shard": "count"}).count() == placed.select("doc_id", "shard").distinct().count()
    assert sharding.assign_shards(none, ["x"]).count() == 0


def test_later_copies_of_line_runs_go(spark, none):
    held = [(1, "a\nb\n\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb\ny"), (4, "b\nc\nd\nb\nc\nd"), (5, None), (6, "")]
    docs = spark.createDataFrame(held, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_lines, r.n_deleted, r.text) for r in line_runs.delete_repeated_runs(docs).collect()}
    assert found == {1: (5, 0, held[0][1]), 2: (5, 3, "x\ny"), 3: (3, 0, "a\nb\ny"), 4: (6, 6, ""), 5: (0, 0, None), 6: (1, 0, "")}
    assert line_runs.delete_repeated_runs(none).count() == 0


def test_later_copies_of_short_documents_and_long_passages_go(spark):
    """Made-up texts of one or two lines, and passages of 60 words on one line or two."""
    words = made_up_words(90, 120)
    one, half, rest = " ".join(words[:60]), " ".join(words[60:90]), " ".join(words[90:])
    held = ["only line", "p\nq", f"r\n{one}\ns\n{half}\n{rest}", "only line", "p\nq", f"t\n{one}\nu", f"v\n{half}\n{rest}\nw", f"x\n{half}\ny", "only line\nz"]
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.text for r in line_runs.delete_repeated_runs(docs).collect()}
    assert found == dict(enumerate([*held[:3], "", "", "t\nu", "v\nw", *held[7:]]))


def test_quality_counts_and_verdicts(spark, none):
    plain = (
        "The river rises in the hills to the north of the town and runs for forty miles before it meets the sea. In winter the water is high, "
        "and farmers move their sheep from the fields by the bank. A mill that was built on the east side is now a museum, with a small garden "
        "and a place to sit. It is open from May to October. Most people who visit are on the way to the coast, but some of them stay for a night."
    )
    noise = " ".join(w + "#%" for w in made_up_words(1, 80))
    cases = [(1, plain, "en"), (2, noise, "en"), (3, "a b c a b c\na b c\n\nx&\na b c", "en"), (4, None, None), (5, "spam " * 80, "en"), (6, " ".join(made_up_words(3, 90)), "xx")]
    found = {r.doc_id: r for r in quality.score_quality(spark.createDataFrame(cases, "doc_id long, text string, lang string")).collect()}
    assert {i for i, r in found.items() if r.kept} == {1, 6}
    assert tuple(found[3][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (13, 14, 1, 1, 12)
    assert found[5].n_repeat_words == 80 and found[4].n_words == 0 and found[4].base_failed
    assert quality.score_quality(none).count() == 0


def test_personal_data_spans(spark, none):
    """The people and numbers are made up for the test."""
    text = "é mail a.b@c.d.org_x@y.zz, ip 1.2.3.4.5.6.7.8 and 300.1.1.1; card 4111 1111-1111 1111, not 4111111111111112; +1 (017) 555-7713"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
    first = found.where("doc_id = 1").first()
    spans = [s.split(":") for s in first.spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.d.org"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (017) 555-7713")
    ]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 2, 1, 1)
    assert found.where("doc_id = 2").first().spans == "" and personal_data.find_personal_data(none).count() == 0


def test_contexts_reveal_further_numbers(spark):
    """Made-up numbers: a phrase that always leads to phone numbers marks one of another form, common words do not."""
    seeds = [(i, f"please ring me on +44 20 7946 {1000 + i} today, she has it") for i in range(30)]
    docs = spark.createDataFrame([*seeds, (90, "so ring me on 0207-946-1234 now"), (91, "order number 0207-946-99 was sent")], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert spans[90] == "phone:14:27" and spans[91] == ""


def test_contexts_reveal_numbers_with_spaces_and_brackets(spark):
    """Made-up numbers in the usual national forms."""
    seeds = [(i, f"please ring me on +44 20 7946 {1000 + i} today") for i in range(30)]
    numbers = ["020 7946 1234", "(020) 7946 0958", "020 (7946) 0958", "01 23 45 67 89", "0207-946-1235", "02079461236"]
    docs = spark.createDataFrame([*seeds, *((100 + i, f"so ring me on {n} now or at 9") for i, n in enumerate(numbers))], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [spans[100 + i] for i in range(len(numbers))] == [f"phone:14:{14 + len(n)}" for n in numbers]


def test_long_lists_of_numbers_keep_their_places(spark):
    text = " ".join(["1.2.3.4"] * 700)
    spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans.split(",")
    assert spans == [f"ip:{8 * i}:{8 * i + 7}" for i in range(700)]


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    """Made-up hosts and lists."""
    entries = [("bad.example", "spam", True, "2024-01-01"), ("bad.example", "spam", False, "2024-03-01"), ("bad.example", "spam", True, "2024-05-01"),
               ("x.good.example", None, True, "2024-02-01"), (None, "spam", True, "2024-01-01")]
    visits = [("http://a.BAD.example/x", "2024-02-01"), ("http://bad.example", "2024-03-01"), ("http://bad.example", "2024-06-01"), ("http://notbad.example", "2024-02-01"),
              ("http://good.example", "2024-03-01"), ("https://x.good.example./", "2024-03-01"), (None, "2024-03-01"), ("no url", "2024-03-01"), ("http://bad.example", None)]
    entries = spark.createDataFrame(entries, "domain string, category string, listed boolean, changed_at string").selectExpr("domain", "category", "listed", "timestamp(changed_at) changed_at")
    visits = spark.createDataFrame([(i, *v) for i, v in enumerate(visits)], "id int, url string, fetched_at string").selectExpr("id", "url", "timestamp(fetched_at) fetched_at")
    found = {r.id: r.categories for r in url_filter.judge_captures(visits, entries).collect()}
    assert found == {0: ["spam"], 1: [], 2: ["spam"], 3: [], 4: [], 5: ["listed"], 6: [], 7: [], 8: []}
