"""Resampling, decontamination and source divergence against plain restatements on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vidmart.llm import decontamination, divergence, resampling

PASSAGE = " ".join(f"shared{i}" for i in range(14))
TEXTS = [None, "", " \n.,- ", "one Two", "ONE, two; three!", PASSAGE, f"Before ({PASSAGE.upper()}) after it", "É é e ß 日本 x1",
         "a-a-b " * 30, f"{PASSAGE}. {PASSAGE}", "one two " * 12, "word " * 25 + "nul \x00 byte", "y" * 300, "one Two"]
ITEMS = [("7", PASSAGE), ("10", PASSAGE + " more"), ("8", "one two"), ("9", None), ("11", " . "), ("8", "one two"), ("12", "nowhere to be found")]
#: ``word``, ``n`` and ``items`` are names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, word string, n string, items string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en" if i % 5 else "de", f"s{i % 3}" if i % 4 else None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id string, text string, hits string")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.mark.parametrize("longest, at_once", [(1, 4_000_000), (3, 50)])
def test_weights_and_draw_equal_brute_force(docs, items, monkeypatch, longest, at_once):
    monkeypatch.setattr(resampling, "AT_ONCE", at_once)
    buckets = 97

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    have, want = (Counter(b for text in texts for b in features(text)) for texts in (TEXTS, [t for _, t in ITEMS]))
    gain = [math.floor(1000 * math.log((want[b] + 1) * (have.total() + buckets) / ((have[b] + 1) * (want.total() + buckets))))
            for b in range(buckets)]
    expected = {}
    for i, text in enumerate(TEXTS):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        expected[i] = (len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    usable = sorted((i for i, t in enumerate(TEXTS) if len(words(t)) >= 2), key=lambda i: (-expected[i][2], i))
    drawn = {i: n for n, i in enumerate(usable[:len(usable) * 40 // 100], 1)}
    rows = resampling.resample(docs, items, longest, buckets, percent=40, least_words=2).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in rows} == expected
    assert {r.doc_id: r["rank"] for r in rows if r["rank"]} == drawn and len(rows) == len(TEXTS)


def test_resampling_of_nothing_and_towards_nothing(docs, items):
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == len(TEXTS)


def leaks_by_hand(text, size=10):
    found, hit, items = words(text), set(), set()
    for item, other in ITEMS:
        other = words(other)
        n = min(size, len(other))
        for window in {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if other else ():
            for i in range(len(found) - n + 1):
                if tuple(found[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    items.add(item)
    return len(found), len(hit), sorted(items)


@pytest.mark.parametrize("at_once", [500_000, 3])
def test_leaks_equal_brute_force_in_one_pass_and_in_several(docs, items, at_once):
    found = decontamination.with_leaks(docs, items, windows_at_once=at_once)
    rows = found.select("doc_id", "leaks.n_words", decontamination.n_hit().alias("n_hit"), "leaks.items", F.col("items").alias("own"))
    assert [(r[1], r[2], r[3]) for r in rows.orderBy("doc_id").collect()] == [leaks_by_hand(t) for t in TEXTS]


def test_leaked_passages_and_documents_are_removed(docs, items):
    passages = items.filter("item_id in ('7', '10')")
    left = {r.doc_id: r.text for r in decontamination.without_leaked_documents(docs, passages, most=0.9).collect()}
    assert left[6] == "Before () after it"
    assert set(range(len(TEXTS))) - set(left) == {5, 9}
    assert all(left[i] == TEXTS[i] for i in left if i != 6)
    assert {r.doc_id: r.text for r in decontamination.without_leaked_documents(docs, items.limit(0)).collect()} == dict(enumerate(TEXTS))


def divergence_by_hand(rows, enough, top):
    used, occurring, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        sources[lang].add(source)
        occurring[lang].update(set(terms))
        used[lang, source].update(terms)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in occurring[lang].items() if n >= enough]

        def share(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        apart = lambda a, b: (a - b) ** 2 // (a + b)
        whole = share(sum((used[lang, s] for s in names), Counter()))
        own = {s: share(used[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(-apart(own[s][t], whole[t]), t) for t in kept if used[lang, s][t] and own[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, n) for n, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("enough, at_once", [(1, 10**6), (2, 10**6), (2, 5), (3, 40), (99, 10**6)])
def test_divergence_equals_brute_force(docs, monkeypatch, enough, at_once):
    for limit in ("TEXT_AT_ONCE", "COUNTS_AT_ONCE"):
        monkeypatch.setattr(divergence, limit, at_once)
    rows = [(r.text or "", r.lang or "", r.source or "") for r in docs.collect()]
    found = divergence.source_divergence(docs, enough, top=3).collect()
    assert {tuple(r) for r in found} == divergence_by_hand(rows, enough, 3)
    assert len(found) == len({tuple(r) for r in found})


def test_divergence_of_an_empty_table(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts():
    import numpy as np
    counts, total = np.array([0, 10**12, 7 * 10**15]), np.array([9 * 10**15])
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // int(total[0]) for c in counts]
