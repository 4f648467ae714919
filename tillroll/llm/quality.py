"""A quality classifier trained without labels.

Simple heuristics vote on each document; each is often wrong and some say
nothing. How reliable each one is follows from how they agree, by
expectation-maximisation. The probabilities this gives to the documents then
train a linear model on hashed features of the text, which also judges
documents on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bytetext import Hasher, blocks, mixed, text_bytes, word_bounds
from tillroll.llm.compression import count_words

FEATURE_BITS = 16
TRAINING_DOCUMENTS = 8_000
TRAINING_TEXT_BYTES = 20_000
VOTES = ("phrases", "echoes", "symbols", "marks", "capitals", "shouts", "sentences", "words")
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]) | (np.arange(256) >= 128)
CAPITALS = np.isin(np.arange(256), range(65, 91))
STOPS = np.isin(np.arange(256), list(b".,;:?"))
PLAIN = LETTERS | STOPS | np.isin(np.arange(256), list(b" \t\r\n0123456789'\"()-"))


def votes_on(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> np.ndarray:
    """A row for each text and a column for each of ``VOTES``: 0 poor, 1 good, -1 no opinion.

    Most heuristics know one kind of poor text and are silent otherwise:
    repeated phrases, words that echo one of the last three, symbols, marks
    that prose rarely has, capitals and words with an exclamation mark. Two
    know prose: by its commas and stops and by the length of its words.
    """
    counts = count_words(data, offsets, hasher)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    starts, ends, heads = word_bounds(data, offsets)
    names = hasher.ranges(data, starts, ends)
    echo = np.zeros(len(names) + 1, np.int64)
    for back in (1, 2, 3):
        echo[back + 1:] |= names[back:] == names[:-back]
    echoes = np.diff(np.cumsum(echo)[heads])
    words = np.maximum(counts["n_words"], 1)
    letters = np.maximum(total(LETTERS[data]), 1)
    stops = total(STOPS[data]) / words
    length = counts["word_chars"] / words
    poor = lambda flags: np.where(flags, 0, -1)
    votes = np.stack([
        poor(counts["n_repeat_words"] > 0.2 * words),
        poor(echoes > 0.2 * words),
        poor(counts["n_symbols"] > 0.1 * words),
        poor(total(~PLAIN[data]) > 0.1 * words),
        poor(total(CAPITALS[data]) > 0.3 * letters),
        poor(total(data == 33) > 0.1 * words),
        np.where((stops > 0.05) & (stops < 0.5), 1, -1),
        np.where((length > 3) & (length < 9), 1, -1),
    ], axis=1)
    votes[counts["n_words"] == 0] = -1
    return votes.astype(np.int8)


def features(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text as (text, feature, weight); a text's squared weights sum to 1.

    Features are the shapes of words (their last three bytes with every
    letter alike, and whether they hold capitals only) and whether a word
    occurred before in the last three.
    """
    starts, ends, heads = word_bounds(data, offsets)
    owner = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    if not len(starts):
        none = np.empty(0, np.int64)
        return none, none, np.empty(0)
    kind = np.where(CAPITALS[data], 1, np.where(LETTERS[data], 2, data.astype(np.int64) + 3)).astype(np.uint64)
    last = [np.where(ends - k >= starts, kind[np.maximum(ends - k, 0)], 0) for k in (1, 2, 3)]
    shape = last[0] | last[1] << np.uint64(10) | last[2] << np.uint64(20)
    words = hasher.ranges(data, starts, ends)
    again = np.zeros(len(words), np.uint64)
    for back in (1, 2, 3):
        again[back:] |= ((words[back:] == words[:-back]) & (owner[back:] == owner[:-back])).astype(np.uint64)
    long = np.minimum((ends - starts) // 8, 3).astype(np.uint64)
    slots = [mixed(x + np.uint64(1)) & np.uint64(2**FEATURE_BITS - 1)
             for x in (shape, again + np.uint64(1 << 40), (long | shape << np.uint64(2)) + np.uint64(1 << 41))]
    pairs = np.concatenate([owner.astype(np.uint64) << np.uint64(FEATURE_BITS) | s for s in slots])
    pairs, times = np.unique(pairs, return_counts=True)
    text = (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64)
    weight = np.sqrt(times)
    norm = np.sqrt(np.bincount(text, weight**2, minlength=len(heads) - 1))
    return text, (pairs & np.uint64(2**FEATURE_BITS - 1)).astype(np.int64), weight / norm[text]


@dataclass
class VoteModel:
    """Share of good documents and, for each heuristic, how it votes on good and on poor ones."""

    good: float
    rates: np.ndarray  # heuristic, class (poor, good), vote (none, poor, good)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good."""
        log = np.log([1 - self.good, self.good]) + sum(
            np.log(self.rates[k][:, votes[:, k] + 1]).T for k in range(votes.shape[1]))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def fit_votes(votes: np.ndarray, times: np.ndarray, turns: int = 100) -> VoteModel:
    """Expectation-maximisation over the distinct vote patterns and how often each occurs.

    It starts from the belief that a vote for poor is rarely wrong and that
    one for good says little.
    """
    n = votes.shape[1]
    start = np.array([[0.35, 0.3, 0.35], [0.49, 0.02, 0.49]])
    model = VoteModel(0.8, np.repeat(start[None], n, axis=0))
    for _ in range(turns):
        good = model.probability(votes)
        share = np.stack([(1 - good) * times, good * times])
        rates = np.stack([[[(share[c] * (votes[:, k] == v)).sum() + 1 for v in (-1, 0, 1)] for c in (0, 1)]
                          for k in range(n)])
        model = VoteModel(float(np.clip((share[1].sum() + 1) / (times.sum() + 2), 0.01, 0.99)),
                          rates / rates.sum(axis=2, keepdims=True))
    return model


def vote_patterns(docs: DataFrame, text: str) -> DataFrame:
    """How many documents got each combination of votes: at most ``3 ** len(VOTES)`` rows."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in blocks(offsets):
                votes = votes_on(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher)
                rows, times = np.unique(votes, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows.T), pa.array(times)],
                                                 [*VOTES, "times"])

    schema = ", ".join([*(f"{v} tinyint" for v in VOTES), "times long"])
    return docs.select(text).mapInArrow(vote, schema).groupBy(*VOTES).agg(F.sum("times").alias("times"))


def train_scorer(texts: list[str], model: VoteModel, turns: int = 200) -> np.ndarray:
    """Weights of a logistic model for the probabilities that ``model`` gives to ``texts``; bias last."""
    hasher = Hasher()
    column = pa.array(texts, pa.string())
    data, offsets = text_bytes(column)
    rows, slots, weights, target = [], [], [], []
    for a, b in blocks(offsets):
        part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        row, slot, weight = features(part, ends, hasher)
        rows.append(row + a)
        slots.append(slot)
        weights.append(weight)
        target.append(model.probability(votes_on(part, ends, hasher)))
    out = np.zeros(2**FEATURE_BITS + 1)
    if not texts:
        return out
    row, slot, weight, target = map(np.concatenate, (rows, slots, weights, target))
    balance = np.where(target > 0.5, 0.5 / max((target > 0.5).mean(), 0.01), 0.5 / max((target <= 0.5).mean(), 0.01))
    scale = np.zeros(2**FEATURE_BITS + 1)
    for _ in range(turns):
        score = np.bincount(row, weight * out[slot], minlength=len(target)) + out[-1]
        error = balance * (1 / (1 + np.exp(-score)) - target)
        step = np.bincount(slot, weight * error[row], minlength=len(out)) / len(target) + 1e-6 * out
        step[-1] = error.mean()
        scale += step**2
        out -= 0.5 * step / (np.sqrt(scale) + 1e-8)
    return out


def quality_scores(docs: DataFrame, text: str = "text", training_documents: int = TRAINING_DOCUMENTS,
                   threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (0 to 1), ``weak_quality`` and ``kept`` to every document.

    ``weak_quality`` is what the heuristics alone say. The heuristics'
    reliability is learnt from the votes on all documents, the linear model
    from about ``training_documents`` different texts of up to 20,000 bytes,
    picked by a hash of the text.
    Scores cover whole texts. A null text counts as empty; a text without
    words has no features and is not kept. Input columns with these names
    are replaced.
    """
    added = ["quality", "weak_quality", "kept"]
    own = [c for c in docs.columns if c not in added]
    docs = docs.select(*(F.col(f"`{c}`") for c in own))
    patterns = vote_patterns(docs, text).toPandas()
    total = int(patterns["times"].sum()) if len(patterns) else 0
    model = fit_votes(patterns[list(VOTES)].to_numpy(np.int8), patterns["times"].to_numpy(np.float64)) \
        if total else VoteModel(0.5, np.full((len(VOTES), 2, 3), 1 / 3))
    share = min(1, training_documents / max(total, 1))
    sample = (docs.select(F.col(text).alias("t")).where(F.octet_length("t") <= TRAINING_TEXT_BYTES).distinct()
              .where(F.pmod(F.xxhash64("t"), F.lit(2**30)) < int(share * 2**30)))
    weights = train_in_task(sample, model)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    named = [f"c{i}" for i in range(len(own))]
    at = own.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = Hasher(), shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            quality, weak = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for a, b in blocks(offsets):
                part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                row, slot, weight = features(part, ends, hasher)
                value = np.bincount(row, weight * known[slot], minlength=b - a) + known[-1]
                quality[a:b] = np.where(np.bincount(row, minlength=b - a) > 0, 1 / (1 + np.exp(-value)), 0)
                weak[a:b] = model.probability(votes_on(part, ends, hasher))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(quality), pa.array(weak), pa.array(quality >= threshold)], [*named, *added])

    types = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(own, named, strict=True)]
    out = docs.toDF(*named).mapInArrow(score, ", ".join([*types, "quality double, weak_quality double, kept boolean"]))
    return out.toDF(*own, *added)


def train_in_task(texts: DataFrame, model: VoteModel) -> np.ndarray:
    """Fit the scorer in one task on the bounded sample ``texts``; only the weights reach the driver."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [train_scorer(list(group["t"]), model).tobytes()]})

    rows = texts.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "weights binary").collect()
    return np.frombuffer(rows[0]["weights"]) if rows else train_scorer([], model)
