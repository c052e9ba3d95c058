"""Language identification with a small convolutional network over bytes.

The lower-cased UTF-8 text is cut into windows of `WINDOW` bytes. Filters of
several widths slide over a window, the strongest response of each filter is
kept, and a softmax layer turns these into a probability for each language. A
document's probabilities are those of all its windows, weighted by their length.

The network is trained with numpy on windows of a bounded sample of labelled
documents: at most about `SAMPLE` for each language, picked by a hash of their
id. A filter that reads one-hot bytes is a table lookup, so that is how the
responses are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents, hash_share, held_out

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents of each language that the network learns from, at most about.
SAMPLE = 1500
EPOCHS = 12
#: Windows that go through the network at once.
AT_ONCE = 512
UNKNOWN = "und"


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        for tables in self.filters:
            tables[:, 0] = 0  # padding
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(labels))).astype(np.float32)

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter (and a constant one), and where it was."""
        codes, best, places = windows.astype(np.intp), [], []
        for tables in self.filters:
            span = codes.shape[1] - len(tables) + 1
            response = tables[0][codes[:, :span]]
            for i in range(1, len(tables)):
                response += tables[i][codes[:, i : i + span]]
            if where:
                places.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        return np.concatenate([np.maximum(np.concatenate(best, axis=1), 0), np.ones((len(codes), 1), np.float32)], axis=1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._softmax(self.pooled(windows)[0] @ self.dense)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Fit by gradient descent (Adam) on the cross entropy. Windows are also cut short, as short texts are."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.dense]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step, wanted = 0, np.eye(len(self.labels), dtype=np.float32)[labels]
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in (order[i : i + 64] for i in range(0, len(order), 64)):
                shown = windows[rows].copy()
                length = rng.integers(12, WINDOW * 2, len(rows))
                shown[np.arange(WINDOW) >= length[:, None]] = 0
                pooled, places = self.pooled(shown, where=True)
                error = (self._softmax(pooled @ self.dense) - wanted[rows]) / len(rows)
                back = (error @ self.dense.T)[:, :-1] * (pooled[:, :-1] > 0)
                gradients, kept = [], np.arange(FILTERS)
                for w, place in enumerate(places):
                    own = back[:, w * FILTERS : (w + 1) * FILTERS]
                    gradient = np.zeros_like(self.filters[w])
                    for i in range(len(gradient)):
                        codes = np.take_along_axis(shown, place + i, axis=1)
                        np.add.at(gradient[i], (codes, np.broadcast_to(kept, codes.shape)), own)
                    gradient[:, 0] = 0
                    gradients.append(gradient)
                gradients.append(pooled.T @ error)
                step += 1
                for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient * gradient - square)
                    weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def as_windows(text: bytes) -> np.ndarray:
    """The text's bytes as rows of `WINDOW`, the last one padded with zeros."""
    padded = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, WINDOW)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """A network trained on labelled documents that aren't held out; none if there are none.

    Each picked document gives one window of its text, at a place picked by hash.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    labels = sorted(counts)
    share = F.create_map(*(F.lit(x) for lang in labels for x in (lang, min(1.0, sample / counts[lang]))))[F.col("lang")]
    start = hash_share(2, "doc_id") * F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    picked = labelled.where(hash_share(1, "doc_id") < share)
    rows = picked.select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text")).collect()
    rows = sorted((row["doc_id"], row["lang"], row["text"]) for row in rows if row["text"])
    if not rows:
        return None
    windows = np.concatenate([as_windows(text.lower().encode()[:WINDOW]) for _, _, text in rows])
    network = ByteNetwork(labels)
    network.train(windows, np.array([labels.index(lang) for _, lang, _ in rows]))
    return network


def predict_language(text: Column, network: ByteNetwork | None) -> Column:
    """``lang_pred`` and ``score`` of each text; `UNKNOWN` and 0 if it is null or has no letter."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter = regex.compile(r"\p{L}")
        for texts in batches:
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if network is not None:
                known = ((i, t) for i, t in enumerate(map(pa.StringScalar.as_py, texts)) if t and letter.search(t))
                for i, sums in weighed(network, known):
                    names[i], scores[i] = network.labels[sums.argmax()], float(sums.max() / sums.sum())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Spark would run a deterministic function again for each filter on its result.
    return predict.asNondeterministic()(text)


def weighed(network: ByteNetwork, texts: Iterator[tuple[int, str]]) -> Iterator[tuple[int, np.ndarray]]:
    """For each (number, text), the sums of its windows' probabilities, weighted by their bytes."""
    owners, waiting, size, sums = [], [], 0, {}

    def settle():
        windows = np.concatenate(waiting)
        owner = np.repeat(owners, [len(w) for w in waiting])
        for i in range(0, len(windows), AT_ONCE):
            part = windows[i : i + AT_ONCE]
            found = network.probabilities(part) * np.count_nonzero(part, axis=1)[:, None]
            for one, row in zip(owner[i : i + AT_ONCE].tolist(), found):
                sums[one] = sums.get(one, 0) + row

    for number, text in texts:
        waiting.append(as_windows(text.lower().encode()))
        owners.append(number)
        size += len(waiting[-1])
        if size >= AT_ONCE:
            settle()
            yield from sums.items()
            owners, waiting, size, sums = [], [], 0, {}
    if waiting:
        settle()
        yield from sums.items()


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """`docs` with columns ``lang_pred`` and ``score``, replacing any of these names."""
    found = predict_language(F.col("text"), network)
    return docs.withColumn("lang_pred", found).withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """`docs` without those that have no text in any language: null, or no letter at all.

    Documents without a language get the predicted one. Where no document is labelled,
    texts with a letter stay all the same, without a language."""
    network = learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", F.struct(predict_language(F.col("text"), network)["lang_pred"].alias("lang")).alias("_found"))
    known = found.where(F.col("_found.lang") != UNKNOWN)
    return known.select(*(F.coalesce(docs[c], F.col("_found.lang")).alias(c) if c == "lang" else docs[c] for c in docs.columns))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that aren't held out."""
    docs = documents(spark, tables_dir)
    return with_language(docs.select("doc_id", "text"), learn_languages(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
