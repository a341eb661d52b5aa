"""Scoring texts by masked pseudo-likelihood.

A small network predicts every word from its neighbours on both sides.  The sum of the
log probabilities it gives to the words that are there is the text's score.

The vocabulary grows with the collection: it holds every word that occurs a few times.
The most frequent words are classes of their own, the others share a class with
words of the same ending.  The network predicts the class (a softmax over groups of classes,
then one within the group); a word's share of its class comes from the counts.  Words
too rare for the vocabulary are spelled: each byte has its probability after the one before it.

Training reads the whole collection: every Spark task runs gradient steps over
its own texts from common weights, and the results are averaged by amount of text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vidmart.llm.storage import written

GROUPS, IN_GROUP = 36, 36
CLASSES = GROUPS * IN_GROUP
#: Classes of spelled words and of what lies beyond either end of a text.
SPELLED, EDGE = 0, CLASSES - 1
#: Words with a class of their own; the classes after theirs are endings, the last of them any other ending.
OWN_CLASS = 1022
OTHER_ENDING = EDGE - 1
#: Words that occur less often are spelled.
LEAST_COUNT = 5
SIDE, DIMENSIONS, HIDDEN = 3, 8, 16
BATCH = 8192
#: Stands before the first and after the last byte of a spelled word; never part of UTF-8.
WORD_END = 0xFF

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"words": (CLASSES, DIMENSIONS), "hidden": (2 * SIDE * DIMENSIONS, HIDDEN), "hidden_bias": (HIDDEN,),
              "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,),
              "member": (GROUPS, HIDDEN, IN_GROUP), "member_bias": (GROUPS, IN_GROUP)}
    return {name: (np.zeros(shape) if name.endswith("bias") else rng.normal(0, 0.3, shape)).astype(np.float32)
            for name, shape in shapes.items()}


def softmax(scores: np.ndarray) -> np.ndarray:
    """Turn scores into shares of each column, in place; words stand in columns, since numpy adds up long rows faster."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def log_shares(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of one chosen row in each column; overwrites the scores."""
    scores -= scores.max(axis=0)
    own = scores[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(scores, out=scores).sum(axis=0))


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every word's class and, in a row each, the classes of its neighbours left and right."""
    edge = np.full(SIDE, EDGE, dtype=np.int64)
    line = np.concatenate([part for text in texts for part in (edge, text)] + [edge])
    inside = np.concatenate([part for text in texts for part in (edge < 0, text >= 0)] + [edge < 0])
    at = np.flatnonzero(inside)
    return line[at], line[at[:, None] + [o for o in range(-SIDE, SIDE + 1) if o]]


def by_group(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order of words by the group of their class, and where each group's words are in it."""
    groups = (targets // IN_GROUP).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
    return np.argsort(groups, kind="stable"), [(g, slice(start, end)) for g, (start, end) in
                                               enumerate(zip([0, *ends[:-1]], ends)) if end > start]


def look_around(net: Weights, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the network sees of each word's neighbours (a row each), and its hidden layer (a column each)."""
    seen = np.take(net["words"], context, axis=0).reshape(len(context), -1)
    return seen, np.tanh(net["hidden"].T @ seen.T + net["hidden_bias"][:, None])


def group_scores(net: Weights, hidden: np.ndarray) -> np.ndarray:
    """Scores of the groups of classes, a column for each word."""
    scores = net["group"].T @ hidden
    scores += net["group_bias"][:, None]
    return scores


def member_scores(net: Weights, hidden: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """Scores of the classes within each word's own group; words are in order of their groups."""
    scores = np.empty((IN_GROUP, hidden.shape[1]), dtype=hidden.dtype)
    for group, part in parts:
        scores[:, part] = net["member"][group].T @ hidden[:, part] + net["member_bias"][group][:, None]
    return scores


def log_probabilities(net: Weights, targets: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log probability of each word's class given its neighbours."""
    order, parts = by_group(targets)
    group, member = np.divmod(targets[order], IN_GROUP)
    _, hidden = look_around(net, np.take(context, order, axis=0))
    found = np.empty(len(targets), dtype=hidden.dtype)
    found[order] = (log_shares(group_scores(net, hidden), group)
                    + log_shares(member_scores(net, hidden, parts), member))
    return found


def gradients(net: Weights, targets: np.ndarray, context: np.ndarray) -> Weights:
    """Slopes of the mean negative log probability."""
    n = len(targets)
    order, parts = by_group(targets)
    context = np.take(context, order, axis=0)
    group, member = np.divmod(targets[order], IN_GROUP)
    seen, hidden = look_around(net, context)
    slopes = {name: np.zeros_like(w) for name, w in net.items()}
    error = softmax(group_scores(net, hidden))
    error[group, np.arange(n)] -= 1
    slopes["group"], slopes["group_bias"] = hidden @ error.T, error.sum(axis=1)
    back = net["group"] @ error
    error = softmax(member_scores(net, hidden, parts))
    error[member, np.arange(n)] -= 1
    for g, part in parts:
        slopes["member"][g], slopes["member_bias"][g] = hidden[:, part] @ error[:, part].T, error[:, part].sum(axis=1)
        back[:, part] += net["member"][g] @ error[:, part]
    back *= 1 - hidden ** 2
    slopes["hidden"], slopes["hidden_bias"] = (back @ seen).T, back.sum(axis=1)
    to_words = (net["hidden"] @ back).reshape(2 * SIDE, DIMENSIONS, n)
    neighbours = context.T.ravel()
    for i in range(DIMENSIONS):
        slopes["words"][:, i] = np.bincount(neighbours, weights=to_words[:, i].ravel(), minlength=CLASSES)
    return {name: slope / n for name, slope in slopes.items()}


def descend(net: Weights, squares: Weights, targets: np.ndarray, context: np.ndarray, rate: float = 0.1) -> None:
    """One gradient step per batch, each weight's rate falling with the slopes it has seen."""
    for start in range(0, len(targets), BATCH):
        for name, slope in gradients(net, targets[start:start + BATCH], context[start:start + BATCH]).items():
            squares[name] += slope ** 2
            net[name] -= rate * slope / (np.sqrt(squares[name]) + 1e-6)


@dataclass
class Vocabulary:
    """Hashes of all known words in ascending order, their classes and log shares of them, and the spelling of the rest.

    Python hashes strings alike on all workers of a Spark application, and only workers compute these.
    """
    hashes: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    spelling: np.ndarray

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Per text, the class of every word and the summed log probabilities of the words within their classes."""
        split = [text.lower().split() for text in texts]
        words = [word for some in split for word in some]
        ends = np.cumsum([len(some) for some in split])
        hashes, inverse = np.unique(hashed(words), return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
        classes, shares = np.full(len(hashes), SPELLED, dtype=np.int16), np.zeros(len(hashes))
        classes[known], shares[known] = self.classes[at[known]], self.shares[at[known]]
        classes, shares = classes[inverse], shares[inverse]
        rare = np.flatnonzero(~known[inverse])
        if len(rare):
            before, after, starts = byte_pairs_of([words[i] for i in rare])
            shares[rare] = np.add.reduceat(self.spelling[before, after], starts)
        sums = np.concatenate([[0.0], np.cumsum(shares)])[np.concatenate([[0], ends]).astype(int)]
        return np.split(classes, ends[:-1]), np.diff(sums)


def hashed(words: list[str]) -> np.ndarray:
    return np.fromiter(map(hash, words), dtype=np.int64, count=len(words))


def byte_pairs_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of every word with its end, the byte before it, and where each word starts."""
    data = [word.encode("utf-8", "replace") for word in words]
    end = bytes([WORD_END])
    line = np.frombuffer(end + end.join(data) + end, dtype=np.uint8)
    starts = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
    return line[:-1], line[1:], starts


def count_words(texts: DataFrame) -> DataFrame:
    """word and n, its number in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = Counter()
            for text in rows["text"]:
                counts.update(text.lower().split())
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_spellings(rare: DataFrame) -> np.ndarray:
    """Log probability of each byte (columns) after each other (rows) in words too rare for the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(1 << 16)
        for rows in batches:
            if len(rows):
                before, after, starts = byte_pairs_of(list(rows["word"]))
                times = np.repeat(rows["n"].to_numpy(), np.diff(np.append(starts, len(before))))
                totals += np.bincount(before.astype(np.int64) << 8 | after, weights=times, minlength=1 << 16)
        pairs = np.flatnonzero(totals)
        yield pd.DataFrame({"pair": pairs, "n": totals[pairs].astype(np.int64)})

    found = rare.mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(1 << 16)
    totals[[r["pair"] for r in found]] = [r["n"] for r in found]
    totals = totals.reshape(256, 256)
    # one more of each pair, so that a byte seen once does not make the one after it certain
    return np.log((totals + 1) / (totals.sum(axis=1, keepdims=True) + 256))


def build_vocabulary(texts: DataFrame) -> Vocabulary:
    """Every word that occurs at least ``LEAST_COUNT`` times in all texts, and the spelling of the others."""
    counts = written(count_words(texts), "word-counts")
    frequent = counts.filter(F.col("n") >= LEAST_COUNT)
    own = {r["word"]: i for i, r in enumerate(frequent.orderBy(F.desc("n"), "word").limit(OWN_CLASS).collect(), 1)}

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"hash": hashed(list(rows["word"])), "own": [own.get(w, 0) for w in rows["word"]],
                                "ending": [w[-2:] for w in rows["word"]], "n": rows["n"]})

    words = written(frequent.mapInPandas(classify, "hash long, own int, ending string, n long"), "word-classes")
    endings = (words.filter("own = 0").groupBy("ending").agg(F.sum("n").alias("total"))
               .orderBy(F.desc("total"), "ending").limit(OTHER_ENDING - OWN_CLASS - 1).collect())
    numbers = words.sparkSession.createDataFrame(
        [(r["ending"], i) for i, r in enumerate(endings, OWN_CLASS + 1)], "ending string, number int")
    known = (words.join(F.broadcast(numbers), "ending", "left")
             .select("hash", "n", F.when(F.col("own") > 0, F.col("own")).otherwise(
                 F.coalesce("number", F.lit(OTHER_ENDING))).cast("short").alias("class")).toArrow())
    hashes, n, classes = (known.column(name).to_numpy() for name in ("hash", "n", "class"))
    order = np.argsort(hashes)
    totals = np.bincount(classes, weights=n, minlength=CLASSES)
    return Vocabulary(hashes[order], classes[order], np.log(n / totals[classes]).astype(np.float32)[order],
                      count_spellings(counts.filter(F.col("n") < LEAST_COUNT)))


def encode_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ``classes`` of its words and ``within``, the summed log probabilities of the words in their classes."""
    shipped = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 200):
                some = rows.iloc[start:start + 200]
                classes, within = shipped.value.encode(list(some["text"]))
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "classes": classes, "within": within})

    return texts.mapInPandas(encode, "doc_id long, classes array<short>, within double")


def train(encoded: DataFrame, rounds: int = 2) -> Weights:
    """Fit the network to all encoded texts; per round every task trains once over its share."""
    spark = encoded.sparkSession
    net = new_weights()
    for _ in range(rounds):
        shipped = spark.sparkContext.broadcast(net)

        def fit(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            own = {name: w.copy() for name, w in shipped.value.items()}
            squares, seen = {name: np.zeros_like(w) for name, w in own.items()}, 0
            for rows in batches:
                for start in range(0, len(rows), 200):
                    targets, context = windows(list(rows["classes"].iloc[start:start + 200]))
                    descend(own, squares, targets, context)
                    seen += len(targets)
            if seen:
                flat = np.concatenate([own[name].ravel() for name in own]).astype(np.float64)
                yield pd.DataFrame({"place": np.arange(len(flat)), "value": flat * seen, "seen": float(seen)})

        means = (encoded.select("classes").mapInPandas(fit, "place int, value double, seen double").groupBy("place")
                 .agg((F.sum("value") / F.sum("seen")).alias("value")).orderBy("place").toPandas()["value"].to_numpy())
        if len(means):
            ends = np.cumsum([w.size for w in net.values()])[:-1]
            net = {name: part.reshape(w.shape).astype(np.float32)
                   for (name, w), part in zip(net.items(), np.split(means, ends))}
    return net


def score_texts(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed) and ``per_word`` (its mean) of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored.  A text that is null or has no
    words has log_likelihood 0 and no mean.  Repeated rows get equal scores; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = written(encode_texts(texts, build_vocabulary(texts)), "encoded-texts")
    shipped = texts.sparkSession.sparkContext.broadcast(train(encoded, rounds))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shipped.value
        for rows in batches:
            for start in range(0, len(rows), 50):
                some = rows.iloc[start:start + 50]
                targets, context = windows(list(some["classes"]))
                found = np.concatenate([log_probabilities(net, targets[i:i + BATCH], context[i:i + BATCH])
                                        for i in range(0, len(targets), BATCH)] or [np.zeros(0)])
                lengths = np.array([len(c) for c in some["classes"]])
                sums = np.diff(np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])[
                    np.concatenate([[0], np.cumsum(lengths)])])
                yield pd.DataFrame({"doc_id": some["doc_id"], "n_words": lengths,
                                    "log_likelihood": sums + some["within"]})

    scored = encoded.mapInPandas(score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
