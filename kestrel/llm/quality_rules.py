"""Quality rules: word and line statistics, and bands of compression ratio.

Repetitive text compresses far better than prose and random data far worse,
so a document is kept only if its zstandard ratio (bytes before by bytes
after) lies within a band. Short texts hardly compress at all; therefore each
range of lengths has a band of its own. Texts longer than a chunk of a fixed
size are also judged by chunks, which finds a bad half that the rest would hide.

Defined results for odd rows: a null text counts as empty, and an empty text
has no words and is not kept. Repeated rows are judged one by one. An input
column that bears the name of the result column is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
          " ratio double, bad_chunks double, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class CompressionBands:
    """Limits of the compression ratio by length.

    ``bands`` lists (bytes from which the band holds, lowest ratio, highest
    ratio), in ascending order. Each chunk of ``chunk_bytes`` must lie within
    the band of that length; a text fails if more than ``max_bad_chunks`` of
    its chunks do not. The last chunk ends with the text and may overlap the
    one before.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.5),
        (128, 0.8, 2.5),
        (256, 1.15, 2.8),
        (1024, 1.4, 3.2),
        (4096, 1.4, 3.6),
        (16384, 1.4, 4.5),
        (65536, 1.4, 6.0),
    )
    chunk_bytes: int = 4096
    max_bad_chunks: float = 0.25
    level: int = 3

    def allows(self, n_bytes: int, ratio: float) -> bool:
        low, high = next((a, b) for least, a, b in reversed(self.bands) if n_bytes >= least)
        return low <= ratio <= high


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur more than once in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    bits = len(words).bit_length()
    # Pack the codes of a window into one integer; once it is full, replace it by its rank.
    keys, used = codes[:n], bits
    for offset in range(1, size):
        if used + bits > 62:
            keys = np.unique(keys, return_inverse=True)[1]
            used = bits
        keys = (keys << bits) | codes[offset:offset + n]
        used += bits
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    return int(np.minimum(np.diff(starts), size).sum()) + size


def judge(text: bytes | None, rules: CompressionBands, compressor) -> tuple:
    """The values of RESULT for one text in UTF-8."""
    text = text or b""
    words = text.split()
    word_chars = len(text.translate(None, WHITESPACE + CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)

    ratio = len(text) / len(compressor.compress(text)) if text else 0.0
    size = rules.chunk_bytes
    starts = [*range(0, len(text) - size, size), len(text) - size] if len(text) > size else ()
    bad = sum(not rules.allows(size, size / len(compressor.compress(text[i:i + size])))
              for i in starts) / max(len(starts), 1)
    kept = not failed and rules.allows(len(text), ratio) and bad <= rules.max_bad_chunks
    return (len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeats,
            ratio, bad, failed, kept)


def add_quality(docs: DataFrame, text: str = "text", into: str = "quality_rules",
                rules: CompressionBands = CompressionBands()) -> DataFrame:
    """Add the struct column ``into`` with the statistics and the verdict ``kept``."""
    names = [field.split()[0] for field in RESULT.split(",")]

    @F.pandas_udf(RESULT)
    def measure(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
        return pd.DataFrame([judge(x, rules, compressor) for x in texts], columns=names)

    return docs.withColumn(into, measure(F.col(text).cast("binary")))
