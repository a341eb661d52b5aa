"""Operators over documents against plain restatements on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from vidmart.llm import byte_pairs, fingerprints, languages, mixing, pseudo_likelihood, repeats, shingle_join

BASE = " ".join(f"word{i}" for i in range(60))
PASSAGE = " ".join(f"shared{i}" for i in range(70))
TEXTS = [None, "", " \n\t ", "one two", "ONE two", BASE, BASE.replace("word30", "other"), BASE.replace("word3", "x"),
         BASE.upper(), f"Före {PASSAGE} nachher", f"{PASSAGE}{PASSAGE}", "é" * 500, "a" * 900, "日本語 text, isn't it?  \n\n",
         PASSAGE * 40, " ".join(f"end{i}" for i in range(99)) + "\0" * 450, "\u00a0\u2003 mixed \x1c spaces 12345 ½²"]
#: ``size``, ``bin`` and ``text_hash`` are names that the operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bin string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 4 else None, None, "x", "y")
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_encoding_equals_the_tokenizer_library_and_decodes_back(docs):
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode_and_decode(docs, ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.n_tokens == len(row.tokens)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, row.tokens)).encode()).hexdigest()


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 2)
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    for words in (["the", " river", "s"], ["the", " house"], [" garden", " wall"], [" river", "the"]):
        pairs.learn(words)
        assert len(pairs.words) <= 5
        for word in words:
            assert pairs.words[word] == (",".join(map(str, library.encode_ordinary(word))), word.encode())


def test_undisputed_pairs_are_merged_before_the_recursive_query():
    """Made-up vocabularies in random order, where a longer token may rank before its parts."""
    random = np.random.default_rng(5)
    for _ in range(30):
        longer = {"".join(random.choice(list("abcd"), random.integers(2, 5))).encode() for _ in range(40)}
        names = [bytes([i]) for i in range(256)] + list(random.permutation(sorted(longer)))
        ranks = {bytes(name): rank for rank, name in enumerate(names)}
        pairs = byte_pairs.BytePairs(ranks)
        words = ["".join(random.choice(list("abcde"), random.integers(1, 20))) for _ in range(200)]
        assert len(pairs.first_merges.starts(words)) < len("".join(words))
        for word, tokens in zip(words, pairs.encode_words(words).to_pylist()):
            parts = [bytes([code]) for code in word.encode()]
            while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                place = min(found)[1]
                parts[place:place + 2] = [parts[place] + parts[place + 1]]
            assert tokens == [ranks[part] for part in parts]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


#: Made-up near copies: a row of texts in which each is close to the next, and texts that share a part with all of them.
CROWD = [" ".join(f"w{i}" for i in range(n, n + 60)) for n in range(0, 60, 4)]
CROWD += [" ".join(f"w{i}" for i in range(30, 90)) + f" own{n}" * (n % 9) for n in range(25)] + [" ".join(f"w{i}" for i in range(40, 60))]


@pytest.mark.parametrize("texts, tile_rows", [(TEXTS, 1024), (CROWD, 1024), (CROWD, 4), (CROWD, 11)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, texts, tile_rows):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", tile_rows)
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents(spark, texts)).collect()}
    assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_a_common_passage_does_not_bring_texts_together(spark, monkeypatch):
    # Made-up texts: one passage stands in all of them, the rest is each one's own.
    texts = [" ".join([*(f"common{i}" for i in range(24)), *(f"t{n}w{i}" for i in range(90))]) for n in range(40)]
    met, across = [], shingle_join.across_blocks
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 4)
    monkeypatch.setattr(shingle_join, "across_blocks", lambda rows: met.append(across(rows)) or met[0])
    found = shingle_join.similar_groups(documents(spark, texts))
    assert {r.component_id for r in found.collect()} == set(range(40))
    assert met[0].count() <= len(texts)


def test_repeated_bytes_equal_brute_force(docs):
    data = [(t or "").encode() for t in TEXTS]
    seen = {}
    for i, d in enumerate(data):
        for at in range(len(d) - repeats.LENGTH + 1):
            seen.setdefault(d[at:at + repeats.LENGTH], []).append((i, at))
    gone = [set() for _ in data]
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            gone[i].update(range(at, at + repeats.LENGTH))
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, d in enumerate(data):
        kept = bytes(b for at, b in enumerate(d) if at not in gone[i])
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(d), len(gone[i]))
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert rows[i].n_spans == sum(at - 1 not in gone[i] for at in gone[i])


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    columns = ["doc_id", "n_removed", "kept_sha256"]
    sorted_out = repeats.remove_repeats(docs).select(columns).collect()
    monkeypatch.setattr(repeats, "CROWDED", 0)
    assert sorted(repeats.remove_repeats(docs).select(columns).collect()) == sorted(sorted_out)


def test_edited_texts_and_fingerprints(spark):
    texts = ["a\nb\nc\nd", "b\nd\nc\na", None, "x", "ünï\ncode"]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i - 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1
    assert len({r.fingerprint for r in rows.values()}) == 4


def test_fingerprint_splits_a_text_few_times(spark):
    texts = spark.createDataFrame([(None,), ("",), ("\n\n",), ("one\ntwo\none",)], "text string")
    vectors = texts.select(fingerprints.fingerprint(F.col("text")).alias("v"))
    plan = vectors._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("split(") <= 1 + len(fingerprints.SEEDS)
    *empty, full = [row.v for row in vectors.collect()]
    assert empty == [[0] * 63] * 3 and full[0] == 3 and len(full) == 63


def test_fingerprints_add_and_subtract(spark):
    f = fingerprints.fingerprint
    whole, part, rest = F.lit("a\nb\nc"), F.lit("b"), F.lit("c\na")
    row = spark.range(1).select((fingerprints.combine(f(part), f(rest)) == f(whole)).alias("added"),
                                (fingerprints.combine(f(whole), f(part), -1) == f(rest)).alias("taken")).first()
    assert row.added and row.taken


def test_counters_and_likeness_of_very_long_texts(spark):
    texts = [("same\n" * 70_000,), *[("\n".join(f"{name}{i}" for i in range(70_000)),) for name in "ab"]]
    vectors = [r.v for r in spark.createDataFrame(texts, "text string").select(fingerprints.fingerprint(F.col("text")).alias("v")).collect()]
    frame = spark.createDataFrame([tuple(vectors)], "same array<long>, one array<long>, other array<long>")
    same, one, other = (fingerprints.signed_counters(frame[c]) for c in frame.columns)
    row = frame.select(same.alias("same"), fingerprints.likeness(one, other).alias("unrelated")).first()
    assert {abs(v) for v in row.same} == {70_000} and row.unrelated < 0.3


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    docs = documents(spark, ["w " * (1 + i % 17) for i in range(900)] + [None, ""])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size and r.taken == r.size * r.copies and r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    assert target["s1"] == pytest.approx(2 * target["s0"]) and target["s2"] == pytest.approx(3 * target["s0"])


def test_longer_texts_are_likelier_in_the_mix(spark):
    docs = spark.createDataFrame([(i, "w " * (50 if i % 2 else 2000), "all" if i < 4000 else "other") for i in range(4400)],
                                 "doc_id long, text string, source string")
    sizes = docs.select("source", mixing.word_count(docs.text).alias("size"))
    quotas = mixing.source_quotas(mixing.ranked_sizes(docs))
    chances = sizes.join(quotas, "source").withColumn("chance", mixing.inclusion(F.col("size")))
    for row in chances.groupBy("source").agg(F.sum(F.col("size") * F.col("chance")).alias("expected"),
                                             F.first(F.col("share") * F.col("source_size")).alias("wanted")).collect():
        assert row.expected == pytest.approx(row.wanted)
    taken = {True: [], False: []}
    for row in mixing.mix_sources(docs).filter("source = 'all'").collect():
        taken[row.size > 50].append(row.copies)
    long, short = (sum(taken[kind]) / len(taken[kind]) for kind in (True, False))
    assert 0.65 < short < 0.75 < long < 0.85  # the small source is full at three times its size, which leaves 0.8


def test_mix_is_the_same_with_more_bins(spark, monkeypatch):
    docs = documents(spark, ["w " * (1 + i % 17) for i in range(900)])
    plain = sorted(map(str, mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(mixing, "BINS", 1)
    monkeypatch.setattr(mixing, "BIN_ROWS", 10)
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == plain


def test_languages_of_unseen_texts(spark):
    # Made-up labelled sentences for the test.
    english, german = "the house and the garden are near the river", "das haus und der garten sind nahe am fluss"
    labelled = spark.createDataFrame([(i, " ".join(words[j % len(words)] for j in range(i, i + 9)), lang)
                                      for i in range(40) for lang, words in (("en", english.split()), ("de", german.split()))],
                                     "doc_id long, text string, lang string")
    network = languages.fit_languages(labelled)
    found = languages.predict_languages(documents(spark, ["the river and the house", "der fluss und das haus", "12 !", None]),
                                        network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"]
    assert languages.fit_languages(labelled.limit(0)) is None


def test_likely_texts_score_higher(spark):
    texts = ["the cat sat on the mat and the dog sat on the rug"] * 200 + ["rug the the on dog on mat sat cat and sat the the", None]
    rows = {r.doc_id: r for r in pseudo_likelihood.score_texts(documents(spark, texts), rounds=1).collect()}
    assert rows[0].per_word > rows[200].per_word
    assert (rows[201].n_words, rows[201].log_likelihood, rows[201].per_word) == (0, 0.0, None)


def test_slopes_and_probabilities_of_the_network_agree():
    rng = np.random.default_rng(1)
    net = {name: w.astype(np.float64) for name, w in pseudo_likelihood.new_weights().items()}
    targets = rng.integers(0, pseudo_likelihood.CLASSES, 300)
    context = rng.integers(0, pseudo_likelihood.CLASSES, (300, 2 * pseudo_likelihood.SIDE))
    found = pseudo_likelihood.log_probabilities(net, targets, context)
    alone = [pseudo_likelihood.log_probabilities(net, targets[i:i + 1], context[i:i + 1])[0] for i in range(300)]
    assert found == pytest.approx(np.array(alone))
    every = np.arange(pseudo_likelihood.CLASSES)
    assert np.exp(pseudo_likelihood.log_probabilities(net, every, np.tile(context[:1], (len(every), 1)))).sum() == pytest.approx(1)
    for name, slope in pseudo_likelihood.gradients(net, targets, context).items():
        place, step = np.unravel_index(np.abs(slope).argmax(), slope.shape), 1e-5
        means = []
        for change in (step, -step):
            moved = {**net, name: net[name].copy()}
            moved[name][place] += change
            means.append(-pseudo_likelihood.log_probabilities(moved, targets, context).mean())
        assert slope[place] == pytest.approx((means[0] - means[1]) / (2 * step), rel=1e-4)


def test_rare_words_count_by_their_spelling(spark):
    # Made-up words: more frequent ones than have a class of their own, and two texts of words seen once.
    common = [" ".join(f"w{i}" for i in range(1500))] * 6
    rare = ["banana bandana anagram", "xqjz#9 kv%wpfy zzq!x~h"]
    plain = "w1 w2 w3"
    rows = {r.doc_id: r for r in pseudo_likelihood.score_texts(documents(spark, [*common, *rare, plain]), rounds=1).collect()}
    assert rows[6].n_words == rows[7].n_words == rows[8].n_words == 3
    assert rows[8].log_likelihood > rows[6].log_likelihood > rows[7].log_likelihood


def test_empty_tables_give_no_rows(empty):
    for result in (byte_pairs.encode_and_decode(empty, byte_pairs.read_ranks()), shingle_join.similar_groups(empty),
                   repeats.remove_repeats(empty), fingerprints.compare_with_edits(empty), mixing.mix_sources(empty),
                   languages.predict_languages(empty, None), pseudo_likelihood.score_texts(empty)):
        assert result.count() == 0
