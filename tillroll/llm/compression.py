"""Quality rules: text that compresses far better or worse than prose of its length is rejected."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bytetext import SPACE, Hasher, blocks, shingles, text_bytes, word_bounds

# Raw bytes divided by zstandard bytes (level 3): the lowest and highest value that prose of up to so
# many bytes reaches, with a margin. Longer texts share more with themselves, so both limits rise.
WHOLE_BANDS = (
    (256, 0.5, 2.15),
    (512, 1.2, 2.05),
    (1024, 1.35, 2.1),
    (2048, 1.55, 2.2),
    (4096, 1.7, 2.3),
    (16384, 1.85, 2.5),
    (None, 2.1, 2.65),
)
# The same for single chunks of so many bytes, and the share of a text's chunks that may lie outside.
CHUNK_BYTES = 2048
CHUNK_BAND = (1.5, 2.45)
CHUNK_SHARE = 0.34

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_bytes long, whole_ratio double, n_chunks long, odd_chunks long")


def compression_measures(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                         chunk_band: tuple[float, float] = CHUNK_BAND) -> DataFrame:
    """Add word, symbol and repetition counts and compression ratios of every whole text.

    ``whole_ratio`` is raw by compressed size, null for an empty or null
    text. ``odd_chunks`` counts the full chunks of ``chunk_bytes`` whose own
    ratio lies outside ``chunk_band``. Columns of the input that bear the
    name of a measure are replaced.
    """
    names = [f.split()[0] for f in MEASURES.split(", ")]
    kept = [c for c in docs.columns if c != text and c not in names]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), MEASURES])
    low, high = chunk_band

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer, hasher = zstandard.ZstdCompressor(level=3), Hasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            n = len(offsets) - 1
            out = {name: np.zeros(n, np.int64) for name in names}
            out["whole_ratio"] = np.full(n, np.nan)
            for a, b in blocks(offsets):
                part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                counted = count_words(part, ends, hasher)
                for name, values in counted.items():
                    out[name][a:b] = values
                for i in range(b - a):
                    raw = part[ends[i]:ends[i + 1]].tobytes()
                    if not raw:
                        continue
                    out["n_bytes"][a + i] = len(raw)
                    out["whole_ratio"][a + i] = len(raw) / len(packer.compress(raw))
                    lines = [x for x in raw.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
                    out["n_dup_lines"][a + i] = len(lines) - len(set(lines))
                    full = len(raw) // chunk_bytes
                    ratios = [chunk_bytes / len(packer.compress(raw[k * chunk_bytes:(k + 1) * chunk_bytes]))
                              for k in range(full)]
                    out["n_chunks"][a + i] = full
                    out["odd_chunks"][a + i] = sum(not low <= r <= high for r in ratios)
            arrays = [pa.array(out[k], mask=np.isnan(out[k]) if k == "whole_ratio" else None) for k in names]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + arrays, [*kept, *names])

    return docs.select(*kept, text).mapInArrow(measure, schema)


def count_words(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, and words in a repeated run of three."""
    starts, ends, heads = word_bounds(data, offsets)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    n_words = np.diff(heads)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    repeated = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        runs = shingles(hasher.ranges(data, starts, ends), 3) + owner[:-2].astype(np.uint64)
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        order = whole[np.argsort(runs[whole])]
        same = runs[order[1:]] == runs[order[:-1]]
        same &= owner[order[1:]] == owner[order[:-1]]
        again = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            repeated[again + k] = True
    return {
        "n_words": n_words,
        "word_chars": total(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[data]),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(n_words)),
    }


def within_bands(whole_bands: tuple = WHOLE_BANDS, chunk_share: float = CHUNK_SHARE):
    """Whether a measured text compresses like prose of its length, whole and by chunks."""
    allowed = F.lit(False)
    for limit, low, high in reversed(whole_bands):
        band = F.col("whole_ratio").between(low, high)
        allowed = band if limit is None else F.when(F.col("n_bytes") <= limit, band).otherwise(allowed)
    return F.coalesce(allowed & (F.col("odd_chunks") <= chunk_share * F.col("n_chunks")), F.lit(False))
