"""Byte-pair encoding and decoding in batched numpy merge rounds.

The distinct words of a batch lie in one flat array of symbols.  In each round
every word merges its lowest-ranked pair, found by binary search over sorted
pair keys, until no word has a pair left to merge.  Documents then pick their
words' ids from the flat result.

Missing texts are encoded as the empty text, which has no ids.  Special strings
inside a text become their single special id, as the tokenizer file asks for.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.tokenizer_files import byte_chars, read_tokenizer, text_slices
from sensorstats.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Published split pattern of this vocabulary: English contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Where white space never comes in runs, a text falls apart before each space without changing its words.
SPACE_RUN = re.compile(r"\s\s|\0")
#: Fragments whose ids a worker keeps before it starts afresh.
KEPT = 500_000
_NO_PAIR = np.iinfo(np.int64).max


class _Numbers(dict):
    """Numbers strings in the order of their first use."""

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        return number


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of flat[start : start + length] for all given pieces."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class BytePairCodec:
    """Encodes texts to ids and decodes ids to text with one vocabulary file."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        to_byte = byte_chars()
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self._first = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])])
        self._base = max(self.token_bytes) + 1
        pairs = [p if isinstance(p, list) else p.split(" ") for p in data["model"]["merges"]]
        keys = np.array([vocab[a] * self._base + vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs])
        self._forget()

    def _forget(self) -> None:
        """Start with the special strings, which have one id each, as the only known fragments."""
        self._known = _Numbers({text: i for i, text in enumerate(self.special)})
        self._flat = np.array(list(self.special.values()), np.uint32)
        self._lengths = np.ones(len(self.special), np.int64)

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For each symbol the rank of the pair it forms with the next one of its word."""
        ranks = np.full(len(symbols), _NO_PAIR)
        together = np.flatnonzero(words[:-1] == words[1:])
        keys = symbols[together] * self._base + symbols[together + 1]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        ranks[together] = np.where(self._keys[at] == keys, self._ranks[at], _NO_PAIR)
        return ranks

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one flat array, and the number of ids of each word."""
        raw = [w.encode() for w in words]
        word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        symbols = self._first[np.frombuffer(b"".join(raw), np.uint8)]
        done_words, done_symbols = [], []
        while len(symbols):
            ranks = self._pair_ranks(symbols, word)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(word)]))
            open_ = lowest != _NO_PAIR
            done_words.append(word[~open_])
            done_symbols.append(symbols[~open_])
            at = np.flatnonzero((ranks == lowest) & open_)
            if len(at):  # in a run such as "aaa" only every other pair can merge
                new_run = np.r_[True, np.diff(at) != 1]
                at = at[(at - np.maximum.accumulate(np.where(new_run, at, 0))) % 2 == 0]
                symbols[at] = self._merged[ranks[at]]
                open_[at + 1] = False
            symbols, word = symbols[open_], word[open_]
        word = np.concatenate([*done_words, word])
        flat = np.concatenate([*done_symbols, symbols]).astype(np.uint32)
        return flat[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(raw))

    def _fragments(self, text: str) -> list[str]:
        """The text cut where no word crosses, special strings apart."""
        if self._split and self._split.search(text):
            parts = self._split.split(text)
            return [f for p in parts for f in ([p] if p in self.special else self._fragments(p))]
        return WORDS.findall(text) if SPACE_RUN.search(text) else text.replace(" ", "\0 ").split("\0")

    def _learn(self, fragments: list[str]) -> None:
        """Encode fragments not met before and append their ids to the flat array."""
        words = [WORDS.findall(f) for f in fragments]
        flat, lengths = self.encode_words([w for own in words for w in own])
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum([len(own) for own in words])]
        self._flat = np.concatenate([self._flat, flat])
        self._lengths = np.concatenate([self._lengths, np.diff(ends, prepend=0)])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > KEPT:
            self._forget()
        known = len(self._known)
        number = self._known.__getitem__
        documents = []
        for text in texts:
            fragments = self._fragments(text)
            documents.append(np.fromiter(map(number, fragments), np.int64, len(fragments)))
        if len(self._known) > known:
            self._learn(list(islice(self._known, known, None)))
        starts = np.cumsum(self._lengths) - self._lengths
        return [ragged_take(self._flat, starts[d], self._lengths[d]) for d in documents]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> BytePairCodec:
    """The compiled codec of a vocabulary, kept by each worker process."""
    return BytePairCodec(spec)


def encoded_documents(docs: DataFrame, spec: str | None = None) -> DataFrame:
    """doc_id and token_ids of every document."""
    spec = spec or read_tokenizer(VOCABULARY)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids = codec(spec).encode(texts)
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), tokens], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    spec = read_tokenizer(VOCABULARY)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for rows, texts in text_slices(batches):
            ids = own.encode(texts)
            columns = [
                rows.column("doc_id"),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
