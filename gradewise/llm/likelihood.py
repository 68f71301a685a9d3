"""Masked pseudo-likelihood of documents under a small bidirectional network.

Each token (a byte of UTF-8) is hidden in turn and predicted from the tokens on
both sides. The sum of the log-probabilities scores a document: the further below
others of its length, the less it reads like the corpus (Salazar et al., "Masked
Language Model Scoring", 2020).

With one token on either side, all that training needs of a corpus is how often
each token stands between each pair of neighbours. Spark counts that over every
document. The table has 256 to the power of 3 cells at most, however large the
corpus, so the network is trained in NumPy on the exact counts of all the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

TOKENS = 256
EDGE = 0            # stands before the first and after the last token
_SOME = 1 << 22     # tokens held at a time, which bounds memory for long texts


def masked(text: bytes) -> Iterator[np.ndarray]:
    """For every token of a text, one number made of its left and right neighbour and itself."""
    for start in range(0, len(text), _SOME):
        part = text[max(0, start - 1):start + _SOME + 1]
        padded = np.frombuffer(bytes([EDGE] * (not start)) + part
                               + bytes([EDGE] * (start + _SOME >= len(text))), np.uint8)
        wide = padded.astype(np.int32)
        yield (wide[:-2] << 16) | (wide[2:] << 8) | wide[1:-1]


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token stands between each pair of neighbours: (cell, seen)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TOKENS ** 3, np.int64)
        held, size = [], 0
        for text in (t.as_py() or b"" for batch in batches for t in batch["text"]):
            for part in masked(text):
                held.append(part)
                size += len(part)
                if size >= _SOME:
                    seen += np.bincount(np.concatenate(held), minlength=len(seen))
                    held, size = [], 0
        if held:
            seen += np.bincount(np.concatenate(held), minlength=len(seen))
        cells = np.flatnonzero(seen)
        for start in range(0, len(cells), 100_000):
            some = cells[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(seen[some])],
                                             ["cell", "seen"])
    return (docs.select(F.col("text").cast("binary").alias("text"))
                .mapInArrow(run, "cell int, seen bigint")
                .groupBy("cell").agg(F.sum("seen").alias("seen")))


class WindowNetwork:
    """Embeds both neighbours, mixes them in a hidden layer and predicts the token between."""

    def __init__(self, size: int = 16, hidden: int = 48, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"left": normal(TOKENS, size) * 4, "right": normal(TOKENS, size) * 4,
                        "mix": normal(2 * size, hidden), "bend": np.zeros(hidden, np.float32),
                        "out": normal(hidden, TOKENS), "bias": np.zeros(TOKENS, np.float32)}

    def forward(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        both = np.concatenate([w["left"][left], w["right"][right]], axis=1)
        hidden = np.tanh(both @ w["mix"] + w["bend"])
        logits = hidden @ w["out"] + w["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return both, hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def fit(self, cells: np.ndarray, seen: np.ndarray, steps: int = 300, rate: float = 0.02
            ) -> WindowNetwork:
        """Adam on the mean loss over everything counted; the same counts give the same network."""
        if not len(cells):
            return self
        pairs, row = np.unique(cells >> 8, return_inverse=True)
        share = np.zeros((len(pairs), TOKENS), np.float32)
        share[row, cells & 255] = seen / seen.sum()
        weight = share.sum(axis=1, keepdims=True)
        left, right = pairs >> 8, pairs & 255
        w = self.weights
        self.weights["bias"] += np.log(share.sum(axis=0) + 1e-7)
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            both, hidden, logs = self.forward(left, right)
            slope = np.exp(logs) * weight - share
            back = (slope @ w["out"].T) * (1 - hidden ** 2)
            inner = back @ w["mix"].T
            half = inner.shape[1] // 2
            grads = {"out": hidden.T @ slope, "bias": slope.sum(axis=0), "mix": both.T @ back,
                     "bend": back.sum(axis=0), "left": np.zeros_like(w["left"]),
                     "right": np.zeros_like(w["right"])}
            np.add.at(grads["left"], left, inner[:, :half])
            np.add.at(grads["right"], right, inner[:, half:])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = w[k] - pace * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def table(self) -> np.ndarray:
        """Log-probability of every cell, so that scoring looks up instead of computing."""
        whole = np.empty((TOKENS, TOKENS, TOKENS), np.float32)
        right = np.arange(TOKENS)
        for left in range(TOKENS):
            whole[left] = self.forward(np.full(TOKENS, left), right)[2]
        return whole.reshape(-1)


def fit_network(docs: DataFrame, steps: int = 300) -> WindowNetwork:
    """The network trained on all of ``docs`` (text)."""
    counts = count_tokens(docs).orderBy("cell").toPandas()  # bounded by TOKENS ** 3
    return WindowNetwork().fit(counts["cell"].to_numpy(np.int64), counts["seen"].to_numpy(), steps)


def score(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """doc_id, n_tokens, log_likelihood and mean of every row of ``docs``.

    Empty and NULL texts have no tokens, a sum of 0 and a NULL mean. Repeated rows are
    scored alike. Other columns are not read. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = network.table()
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            sums = [float(sum(table[part].sum(dtype=np.float64) for part in masked(t))) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(sums, pa.float64())], ["doc_id", "n_tokens", "log_likelihood"])
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                .mapInArrow(run, "doc_id bigint, n_tokens bigint, log_likelihood double")
                .withColumn("mean", F.try_divide("log_likelihood", "n_tokens")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, fit_network(docs))
