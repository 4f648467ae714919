"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what single terms suggest. A factorization machine
also gives every two terms of a text a weight, the inner product of their
factors, and so learns pairs that matter together, such as an insult and
the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bytetext import LOWER_VALUES, Hasher, blocks, text_bytes, word_bounds

TERM_BITS = 18
FACTORS = 4
PREFIX_BYTES = (5, 7, 9)
# A term has a weight only if toxic documents hold it so many standard deviations more or less often
# than chance has it; the others tell single texts apart.
TELLING = 4
TRAINING_DOCUMENTS = 10_000
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]) | (np.arange(256) >= 128)


def terms(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hashed term, weight) of every different term: words and the beginnings of long words.

    A word is a run of letters, A-Z in lower case. The weight grows with the
    logarithm of the number of times the term occurs.
    """
    starts, ends, heads = word_bounds(data, offsets, LETTERS)
    owner = np.repeat(np.arange(len(heads) - 1, dtype=np.uint64), np.diff(heads)) << np.uint64(TERM_BITS)
    slot = np.uint64(2**TERM_BITS - 1)
    found = [owner | hasher.ranges(data, starts, ends) & slot]
    for size in PREFIX_BYTES:
        long = ends - starts > size
        found.append(owner[long] | (hasher.ranges(data, starts[long], starts[long] + size) + np.uint64(size)) & slot)
    pairs, times = np.unique(np.concatenate(found), return_counts=True)
    return ((pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & slot).astype(np.int64),
            (0.3 * (1 + np.log(times))).astype(np.float32))


class FactorizationMachine:
    """``bias + sum(w[i] x[i]) + sum over pairs(v[i] . v[j] x[i] x[j])``, as a probability."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def raw(self, row: np.ndarray, slot: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Score of each of ``n`` texts before the logistic function, and its sums by factor."""
        score = self.bias + np.bincount(row, self.weights[slot] * x, minlength=n)
        sums = np.empty((len(self.factors), n))
        for k, factor in enumerate(self.factors):
            part = factor[slot] * x
            sums[k] = np.bincount(row, part, minlength=n)
            score += 0.5 * (sums[k] ** 2 - np.bincount(row, part**2, minlength=n))
        return score, sums

    def probability(self, row: np.ndarray, slot: np.ndarray, x: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(row, slot, x, n)[0], -30, 30)))


def fit_machine(texts: list[str], labels: np.ndarray, epochs: int = 20, batch: int = 256,
                rate: float = 0.05, decay: float = 1e-5) -> FactorizationMachine:
    """Adaptive gradient descent on the logistic loss, both classes weighted alike."""
    size = 2**TERM_BITS
    rng = np.random.default_rng(0)
    machine = FactorizationMachine(0.0, np.zeros(size, np.float32),
                                   rng.normal(0, 0.01, (FACTORS, size)).astype(np.float32))
    if not len(labels) or labels.min() == labels.max():
        machine.factors[:] = 0
        machine.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))) if len(labels) else -3.0
        return machine
    order = rng.permutation(len(labels))
    labels = labels[order]
    data, offsets = text_bytes(pa.array([texts[i] for i in order], pa.string()))
    hasher, parts = Hasher(LOWER_VALUES), []
    for a in range(0, len(labels), batch):
        b = min(a + batch, len(labels))
        parts.append((labels[a:b], *terms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher)))
    poor = labels.mean()
    seen = sum(np.bincount(slot, minlength=size) for _, _, slot, _ in parts)
    toxic = sum(np.bincount(slot, target[row], minlength=size) for target, row, slot, _ in parts)
    expected = seen * poor
    telling = np.abs(toxic - expected) > TELLING * np.sqrt(expected * (1 - poor) + 1)
    parts = [(target, *(c[telling[slot]] for c in (row, slot, x))) for target, row, slot, x in parts]
    machine.factors[:, ~telling] = 0
    scale_w, scale_v, scale_b = np.full(size, 1e-6, np.float32), np.full((FACTORS, size), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        for target, row, slot, x in parts:
            n = len(target)
            score, sums = machine.raw(row, slot, x, n)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * np.where(target, 0.5 / poor, 0.5 / (1 - poor)) / n
            used, at = np.unique(slot, return_inverse=True)
            push = error[row] * x
            step = np.bincount(at, push) + decay * machine.weights[used]
            scale_w[used] += step**2
            machine.weights[used] -= rate * step / np.sqrt(scale_w[used])
            for k in range(FACTORS):
                factor = machine.factors[k]
                step = np.bincount(at, push * (sums[k][row] - factor[slot] * x)) + decay * factor[used]
                scale_v[k, used] += step**2
                factor[used] -= 0.2 * rate * step / np.sqrt(scale_v[k, used])
            scale_b += error.sum() ** 2
            machine.bias -= rate * error.sum() / np.sqrt(scale_b)
    return machine


def training_sample(labelled: DataFrame, size: int) -> DataFrame:
    """About ``size`` different rows of ``text, toxic``, picked by a hash of the text; copies count once."""
    different = labelled.select(F.xxhash64("text"), "toxic").distinct().count()
    share = min(1, size / max(different, 1))
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**30)) < int(share * 2**30)).distinct()


def labelled_texts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   most: int = 2 * TRAINING_DOCUMENTS) -> DataFrame:
    """``text, toxic`` of about ``most`` labelled documents, picked by a hash of the id.

    Only so many labels go to the tasks that read the texts, and no text is shuffled.
    """
    labels = labels.select(doc_id, "toxic").dropna().distinct()
    share = min(1, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(doc_id), F.lit(2**30)) < int(share * 2**30))
    return docs.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("text", "toxic")


def toxicity_scores(docs: DataFrame, labelled: DataFrame, text: str = "text",
                    training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, from its whole text alone.

    ``labelled`` has columns ``text`` and ``toxic`` (1 or 0; rows with a null
    are left out). About ``training_documents`` of its different rows are used,
    picked by a hash of the text. A null text
    counts as empty and gets the score of a text without terms. Without
    labels of both kinds every document gets one low or high score. An input
    column ``score`` is replaced.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    sample = training_sample(labelled, training_documents)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "toxic"])
        machine = fit_machine(list(group["text"]), group["toxic"].to_numpy(np.float64))
        return pd.DataFrame({"bias": [machine.bias], "weights": [machine.weights.tobytes()],
                             "factors": [machine.factors.tobytes()]})

    found = (sample.withColumn("all", F.lit(0)).groupBy("all")
             .applyInPandas(fit, "bias double, weights binary, factors binary").collect())
    machine = FactorizationMachine(
        found[0]["bias"], np.frombuffer(found[0]["weights"], np.float32),
        np.frombuffer(found[0]["factors"], np.float32).reshape(FACTORS, -1)) if found else fit_machine([], np.empty(0))
    shared = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.weights, machine.factors))
    own = [c for c in docs.columns if c != "score"]
    named = [f"c{i}" for i in range(len(own))]
    at = own.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher = FactorizationMachine(*shared.value), Hasher(LOWER_VALUES)
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            scores = np.empty(batch.num_rows)
            for a, b in blocks(offsets):
                found = terms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher)
                scores[a:b] = known.probability(*found, b - a)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*named, "score"])

    types = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(own, named, strict=True)]
    return (docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(own, named, strict=True)))
            .mapInArrow(score, ", ".join([*types, "score double"])).toDF(*own, "score"))
