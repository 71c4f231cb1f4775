"""BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a word exactly one token can be the last one of the
prefix's encoding. An automaton over the vocabulary lists the tokens that end
at each position; the last token is the one that byte-pair merging would leave
standing next to the last token of the prefix before it. Following these last
tokens back from the end of the word gives the ids that merging would give,
in time proportional to the word's length.

Defined results for odd rows: a null text counts as empty, and an empty text
has no ids; null ids decode to the empty text. Repeated rows are encoded one by
one. An input column that bears the name of a result column is replaced.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

END = "\0"  # stands for the end of a word; no symbol of a byte-level vocabulary
MAX_CACHED = 200_000  # words, and pairs of tokens, that a Python worker remembers: some 120 MB
LONGEST_CACHED = 64  # letters of a remembered word


class PairTests(dict):
    """Whether merging leaves ``token`` whole after ``before`` (-1: at the start), by that pair."""

    def __init__(self, vocab: dict[str, int], merges: list, symbols: dict[int, tuple[str, ...]]):
        super().__init__()
        self.vocab, self.symbols = vocab, symbols
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i
                      for i, m in enumerate(merges)}

    def merged(self, symbols: tuple[str, ...]) -> list[str]:
        """Byte-pair merging step by step; only used on the symbols of one or two tokens."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def __missing__(self, pair: tuple[int, int]) -> bool:
        before, token = pair
        head = self.symbols[before] if before >= 0 else ()
        ids = [self.vocab.get(part) for part in self.merged(head + self.symbols[token])]
        if len(self) >= MAX_CACHED:
            self.clear()
        self[pair] = known = ids == ([before, token] if head else [token])
        return known


class WordCodec(dict):
    """Packed ids by word; computes those of unknown words and remembers recent ones."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        super().__init__()
        self.letters = byte_symbols()
        self.automaton = ahocorasick.Automaton()
        symbols = {}
        for token, i in vocab.items():
            ends = bool(suffix) and token.endswith(suffix) and token != suffix
            plain = token.removesuffix(suffix) if ends else token
            symbols[i] = (*plain[:-1], plain[-1] + suffix) if ends else tuple(plain)
            if ends or not suffix:
                self.automaton.add_word(plain + END, (len(plain), i))
            if not ends:
                self.automaton.add_word(plain, (len(plain), i))
        self.automaton.make_automaton()
        self.stands = PairTests(vocab, merges, symbols)

    def __missing__(self, word: str) -> bytes:
        spelled = "".join(map(self.letters.__getitem__, word.encode()))
        n, stands = len(spelled), self.stands
        # By prefix: its last token and that token's length.
        tokens, lengths = [-1] + [None] * n, [0] * (n + 1)
        for end, (length, token) in self.automaton.iter(spelled + END):
            if end < n - 1:
                end += 1
            elif end < n:
                continue  # without the word's end, no token may close the word
            if tokens[end] is None:
                before = tokens[end - length]
                if before is not None and stands[before, token]:
                    tokens[end], lengths[end] = token, length
        ids, at = [], n
        while at:
            if tokens[at] is None:
                raise ValueError(f"the vocabulary can't spell {word!r}")
            ids.append(tokens[at])
            at -= lengths[at]
        ids.reverse()
        packed = pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[word] = packed
        return packed


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def lower(text: str) -> str:
    """Lower case letter by letter: a sigma that ends a word is treated as any other."""
    return text.replace("\u03a3", "\u03c3").lower()


class Decoder:
    """The text of token ids; needs only the names of a definition's tokens."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        names = {i: token for token, i in parts["model"]["vocab"].items()}
        names |= {token["id"]: token["content"] for token in parts["added_tokens"]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.decoder = Tokenizer.from_str(definition).decoder

    def decode(self, ids: bytes | None) -> str:
        tokens = [self.names[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


class Encoder:
    """A tokenizer definition with NFC, lower case and white space as text rules.

    Raises ValueError for a definition with other rules, which this codec
    would not follow.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        rules = parts["normalizer"] or {"type": "Sequence", "normalizers": []}
        rules = {json.dumps(r, sort_keys=True) for r in rules.get("normalizers", [rules])}
        known = [json.dumps(r, sort_keys=True) for r in (
            {"type": "NFC"}, {"type": "Lowercase"},
            {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "})]
        split = parts["pre_tokenizer"].get("pretokenizers", [])
        if rules - {*known} or [s["type"] for s in split] != ["Split", "ByteLevel"] \
                or (split[0]["behavior"], split[0]["invert"]) != ("Removed", True):
            raise ValueError("this tokenizer has text rules that the codec doesn't know")
        # White space need not be replaced: the split drops all of it.
        self.composes, self.lowers = known[0] in rules, known[1] in rules
        pattern = split[0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace("\\s", "\\p{White_Space}"))
        # The same classes within ASCII, for Python's faster engine.
        for general, ascii_only in (("\\s", " \\t-\\r"), ("\\p{L}", "A-Za-z"), ("\\p{N}", "0-9")):
            pattern = re.sub(r"\[[^]]*\]", lambda m: m[0].replace(general, ascii_only), pattern)
        self.split_ascii = re.compile(pattern)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added = {text: pack("<I", i) for text, i in added.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, added)) + ")")
        model = parts["model"]
        self.words = WordCodec(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        out = []
        for piece in self.marks.split(text or "") if self.added else [text or ""]:
            if piece in self.added:
                out.append(self.added[piece])
                continue
            plain = piece.isascii()
            if self.composes and not plain:
                piece = unicodedata.normalize("NFC", piece)
            if self.lowers:
                piece = lower(piece)
            found = (self.split_ascii if plain else self.split).findall(piece)
            out += map(self.words.__getitem__, found)
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Built once in each Python worker, like the decoder."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, definition: str, text: str = "text") -> Column:
    """Packed ids of a text column; ``definition`` is the JSON text of the tokenizer."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(shared.value).encode)

    return encode(F.coalesce(F.col(text), F.lit("")))


def decoded(docs: DataFrame, definition: str, ids: str = "token_ids") -> Column:
    """The text that a column of packed ids stands for."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(decoder(shared.value).decode)

    return decode(F.coalesce(F.col(ids), F.lit(b"")))


def encode_documents(docs: DataFrame, definition: str, text: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """Add the packed ids of each document's whole text."""
    return docs.withColumn(into, encoded(docs, definition, text))


def decode_documents(docs: DataFrame, definition: str, ids: str = "token_ids",
                     into: str = "decoded") -> DataFrame:
    """Add the text that each document's ids stand for."""
    return docs.withColumn(into, decoded(docs, definition, ids))


def encode_and_decode_documents(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
                                into: str = "decoded") -> DataFrame:
    """Add both the packed ids and the text that they stand for, with one Python worker in each task."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        found = texts.map(encoder(shared.value).encode)
        return pd.DataFrame({"ids": found, "decoded": found.map(decoder(shared.value).decode)})

    coded = docs.withColumn(ids, both(F.coalesce(F.col(text), F.lit(""))))
    return coded.withColumns({into: F.col(ids)["decoded"], ids: F.col(ids)["ids"]})
