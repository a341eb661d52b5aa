"""Language identification with a small byte convolutional network.

Text is cut into windows of fixed length.  Each byte becomes a short vector,
filters of several widths slide over them, the strongest response of each
filter in a window is kept, and a softmax layer turns these into language
probabilities.  The network is trained in numpy on a bounded sample of labelled texts and applied to
every window of every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vidmart.llm.storage import bound_batches

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
BYTE_DIMENSIONS = 8
UNDETERMINED = "und"
#: Windows scored at once; keeps the intermediate arrays within the processor's cache.
BATCH = 64


@dataclass
class ByteNetwork:
    languages: list[str]
    bytes_: np.ndarray
    filters: dict[int, np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per width: the stacked byte vectors and each filter's response at each position."""
        vectors = self.bytes_[windows]
        for width, weights in self.filters.items():
            spans = sliding_window_view(vectors, width, axis=1).transpose(0, 1, 3, 2)
            spans = spans.reshape(len(windows), -1, width * BYTE_DIMENSIONS)
            yield width, spans, spans @ weights

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([r.max(axis=1) for _, _, r in self.responses(windows)], axis=1)
        return softmax(np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def text_windows(data: bytes) -> np.ndarray:
    """All of ``data`` in rows of fixed length, the last one filled up with zeros."""
    rows = max(1, math.ceil(len(data) / WINDOW))
    padded = np.zeros(rows * WINDOW, dtype=np.uint8)
    padded[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return padded.reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], steps: int = 900, batch: int = 128, seed: int = 1) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [np.concatenate([text_windows(t.encode("utf-8", "replace")) for t, label in zip(texts, labels)
                                   if label == language]) for language in languages]
    pooled = FILTERS * len(WIDTHS)
    vectors = rng.normal(0, 1, (256, BYTE_DIMENSIONS)).astype(np.float32)
    vectors[0] = 0
    net = ByteNetwork(languages, vectors,
                      {w: rng.normal(0, (w * BYTE_DIMENSIONS) ** -0.5, (w * BYTE_DIMENSIONS, FILTERS)).astype(np.float32)
                       for w in WIDTHS},
                      np.zeros(pooled, np.float32), rng.normal(0, 0.1, (pooled, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters.values(), net.filter_bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(languages), size=batch)
        windows = np.stack([by_language[t][rng.integers(len(by_language[t]))] for t in truth])
        rate = 0.01 * (1 - step / (steps + 1))
        for i, (weight, slope) in enumerate(zip(weights, gradients(net, windows, truth))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            weight -= rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-6)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss, in the order filters by width, filter bias, output, output bias."""
    rows = np.arange(len(windows))
    strongest, peaks = [], []
    for _, spans, response in net.responses(windows):
        at = response.argmax(axis=1)
        peaks.append(np.take_along_axis(response, at[:, None, :], axis=1)[:, 0])
        strongest.append(spans[rows[:, None], at])
    pooled = np.maximum(np.concatenate(peaks, axis=1) + net.filter_bias, 0)
    error = softmax(pooled @ net.output + net.output_bias)
    error[rows, truth] -= 1
    error /= len(windows)
    back = (error @ net.output.T) * (pooled > 0)
    by_width = [np.einsum("bfd,bf->df", spans, back[:, i * FILTERS:(i + 1) * FILTERS])
                for i, spans in enumerate(strongest)]
    return [*by_width, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, texts_per_language: int = 250) -> ByteNetwork | None:
    """Train on at most ``texts_per_language`` texts of each language (columns doc_id, text, lang).

    The sample is fixed by a hash of the id.  Without labelled text there is no network.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sample = (usable.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts_per_language)
              .select("text", "lang").orderBy("lang", "text").collect())
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def language_of(text: Column, network: ByteNetwork | None, spark: SparkSession) -> Column:
    """Predicted language of a text as a struct of lang_pred and score, the mean probability over its windows."""
    bound_batches(spark)
    shipped = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shipped.value
        for texts in batches:
            yield pd.DataFrame([(UNDETERMINED, 0.0) if text is None else guess(net, text) for text in texts],
                               columns=["lang_pred", "score"])

    # so that Spark does not run the network again for a filter on its result
    predict = predict.asNondeterministic()
    return predict(F.when(has_letter(text) & F.lit(network is not None), text))


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored.  A text that is
    null or has no letter gives ``und`` with score 0, and so does any text when
    there is no network.  Rows are judged one by one, repeated ones alike.
    """
    found = docs.select("doc_id", language_of(F.col("text"), network, docs.sparkSession).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def guess(net: ByteNetwork, text: str) -> tuple[str, float]:
    windows = text_windows(text.encode("utf-8", "replace"))
    total = sum(net.probabilities(windows[i:i + BATCH]).sum(axis=0) for i in range(0, len(windows), BATCH))
    best = int(np.argmax(total))
    return net.languages[best], float(min(1.0, total[best] / len(windows)))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
