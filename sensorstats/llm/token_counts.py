"""Token counts from a deterministic transducer compiled out of a BPE vocabulary.

Reading a word symbol by symbol, the encoding of the part read so far changes
only at its end.  A state holds what later symbols can still change: every
unfinished vocabulary entry at the end of the part, with the last token before
it and the count up to there.  Each transition notes how many tokens it adds.
States and transitions are compiled when first met and kept by the worker.

White space resets the transducer, so what a piece of text does to any state is
known from its first and last fragment and the count in between.  These maps
compose associatively: the pieces of a long text are counted by different tasks
and their maps combined in a tree.

Missing texts count as empty: no bytes, no tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.common import whole_text
from sensorstats.llm.tokenizer_files import byte_chars, read_tokenizer, text_slices
from sensorstats.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Published split pattern of this vocabulary; what it does not match is white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Unicode white space.  str.split() also splits at four control characters that are not.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
CONTROL = regex.compile("[\x1c-\x1f]")
PIECE_CHARS = 1_000_000
#: Neighbouring maps combined at once; two levels hold more pieces than a text of Spark's greatest length has.
FAN_IN = 64
#: Compiled words or transitions kept before a worker starts afresh.
KEPT = 700_000
_END = 256  # added to a word's last byte: the vocabulary has its own symbols for word ends


class CountingTransducer:
    """Counts the BPE tokens of a word given as bytes."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        to_byte, end = byte_chars(), data["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in data["added_tokens"]]

        def symbols(token: str) -> tuple[int, ...]:
            own = [to_byte[c] for c in token.removesuffix(end)]
            return (*own[:-1], own[-1] + _END * token.endswith(end))

        pairs = [p if isinstance(p, list) else p.split(" ") for p in data["model"]["merges"]]
        self._ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(pairs)}
        self._children: list[dict[int, int]] = [{}]
        self._token: list[tuple[int, ...] | None] = [None]
        for token in data["model"]["vocab"]:
            if token not in self.special:
                self._add(symbols(token))
        self._fits: dict = {}
        self._reset()

    def _add(self, token: tuple[int, ...]) -> None:
        node = 0
        for symbol in token:
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._token.append(None)
            node = self._children[node][symbol]
        self._token[node] = token

    def _reset(self) -> None:
        self._states: dict[tuple, int] = {((0, None, 0),): 0}
        self._open: list[tuple] = list(self._states)
        self._moves: dict[int, tuple[int, int]] = {}

    def _adjacent(self, left: tuple[int, ...], right: tuple[int, ...]) -> bool:
        """Whether the two tokens can stand next to each other: merging their symbols gives them back."""
        known = self._fits.get((left, right))
        if known is None:
            parts = [(s,) for s in left + right]
            while len(parts) > 1:
                rank, i = min((self._ranks.get(p, KEPT), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == KEPT:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(self._fits) > KEPT:
                self._fits.clear()
            known = self._fits[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Follow every unfinished entry by one symbol; the one that ends in a fitting token is the encoding's last."""
        ahead, last, added = [], None, 0
        for node, before, count in self._open[state]:
            child = self._children[node].get(symbol)
            if child is None:
                continue
            ahead.append((child, before, count))
            token = self._token[child]
            if last is None and token and (before is None or self._adjacent(before, token)):
                last, added = token, count + 1
        entries = [(node, before, count - added) for node, before, count in ahead if self._children[node]]
        key = (*entries, (0, last, 0))
        target = self._states.get(key)
        if target is None:
            target = self._states[key] = len(self._open)
            self._open.append(key)
        move = self._moves[state << 9 | symbol] = (target, added)
        return move

    def count(self, word: bytes) -> int:
        if len(self._moves) > KEPT:
            self._reset()
        state = total = 0
        moves = self._moves
        for symbol in (*word[:-1], word[-1] + _END):
            state, added = moves.get(state << 9 | symbol) or self._compile(state, symbol)
            total += added
        return total


class FragmentCounts(dict):
    """Token counts of the fragments between white space, computed when first asked for."""

    def __init__(self, spec: str) -> None:
        self._words = CountingTransducer(spec)
        self._special = regex.compile("|".join(map(regex.escape, self._words.special)) or r"(?!)")

    def __missing__(self, fragment: str) -> int:
        stem, last = fragment[:-1], fragment[-1:]
        # a word and one sign; a dotted capital I ends in a sign of its own once lowered
        if stem.isalpha() and "İ" not in stem and last.isascii() and not last.isalpha():
            return self[stem] + self[last]
        special = len(self._special.findall(fragment))
        total = special
        for part in self._special.split(fragment) if special else [fragment]:
            # a capital sigma is lowered letter by letter, not to its form at word ends
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(self._words.count(w.encode()) for w in WORDS.findall(part))
        if len(self) > KEPT:
            self.clear()
        if len(fragment) < 100:
            self[fragment] = total
        return total

    def text(self, text: str) -> int:
        """Tokens of a whole text."""
        pieces = (self.piece(text[i : i + PIECE_CHARS]) for i in range(0, len(text), PIECE_CHARS))
        *_, whole = accumulate(pieces, self.compose, initial=("", 0, None))
        return self.total(whole)

    def total(self, whole: tuple[str, int, str | None]) -> int:
        """Tokens of a text whose map is ``whole``."""
        head, inner, tail = whole
        return self[head] + inner + (self[tail] if tail else 0)

    def piece(self, text: str) -> tuple[str, int, str | None]:
        """What a piece does: its first fragment, the tokens between, its last fragment (None without white space)."""
        if CONTROL.search(text):
            parts = SPACE.split(text)
        else:
            parts = text.split()
            if not parts:
                return ("", 0, "") if text else ("", 0, None)
            if text[0].isspace():
                parts.insert(0, "")
            if text[-1].isspace():
                parts.append("")
        if len(parts) == 1:
            return parts[0], 0, None
        return parts[0], sum(map(self.__getitem__, parts[1:-1])), parts[-1]

    def compose(self, left: tuple, right: tuple) -> tuple:
        """The map of two neighbouring pieces."""
        (head, inner, tail), (next_head, next_inner, next_tail) = left, right
        if tail is None:
            return head + next_head, next_inner, next_tail
        if next_tail is None:
            return head, inner, tail + next_head
        return head, inner + self[tail + next_head] + next_inner, next_tail


@lru_cache(maxsize=2)
def fragment_counts(spec: str) -> FragmentCounts:
    """The compiled counts of a vocabulary, kept by each worker process."""
    return FragmentCounts(spec)


_MAPS = "doc_id long, n_bytes long, digest string, piece int, copies long, head string, inner long, tail string"


def long_text_counts(rows: DataFrame, spec: str, piece_chars: int) -> DataFrame:
    """doc_id, n_bytes and n_tokens of long texts, each counted by many tasks.

    A text goes by its id and digest, which a repeated attempt finds again.  Rows equal in both
    are counted once and given back as often as they came.
    """
    key = ["doc_id", "n_bytes", "digest"]
    kind = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("piece", pa.int32()), ("text", pa.string())])
    maps = pa.schema([*list(kind)[:4], ("copies", pa.int64()), ("head", pa.string()), ("inner", pa.int64()), ("tail", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                *ids, text = (column[i].as_py() for column in batch.columns)
                for piece, start in enumerate(range(0, len(text), piece_chars)):
                    yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*ids, piece, text[start : start + piece_chars]), kind, strict=True)], schema=kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = fragment_counts(spec)
        for some, texts in text_slices(batches):
            known = zip(*map(counts.piece, texts), strict=True)
            ones = pa.array([1] * len(texts), pa.int64())
            columns = [pa.array(values, f.type) for values, f in zip(known, list(maps)[5:], strict=True)]
            yield pa.RecordBatch.from_arrays([*some.columns[:4], ones, *columns], schema=maps)

    def combine(group: pa.Table) -> pa.Table:
        counts, found, copies = fragment_counts(spec), {}, 0
        first = min(group.column("piece").to_pylist())
        for row in group.to_pylist():
            found[row["piece"]] = (row["head"], row["inner"], row["tail"])
            copies += row["copies"] * (row["piece"] == first)
        *_, whole = accumulate((found[piece] for piece in sorted(found)), counts.compose)
        values = (*(group.column(k)[0].as_py() for k in key), first // FAN_IN, copies, *whole)
        return pa.table([pa.array([x], f.type) for x, f in zip(values, maps, strict=True)], schema=maps)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = fragment_counts(spec)
        for batch in batches:
            ends = zip(*(batch.column(name).to_pylist() for name in ("head", "inner", "tail")), strict=True)
            tokens = pa.array([counts.total(whole) for whole in ends], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column("copies"), tokens], ["doc_id", "n_bytes", "copies", "n_tokens"])

    texts = rows.select("doc_id", "n_bytes", F.sha2("text", 256).alias("digest"), "text")
    pieces = texts.mapInArrow(cut, "doc_id long, n_bytes long, digest string, piece int, text string")
    found = pieces.repartition("digest", "piece").mapInArrow(read, _MAPS)
    for _ in range(2):
        found = found.groupBy(*key, F.floor(F.col("piece") / FAN_IN).alias("part")).applyInArrow(combine, _MAPS)
    whole = found.mapInArrow(finish, "doc_id long, n_bytes long, copies long, n_tokens long")
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return whole.select("doc_id", "n_bytes", "n_tokens", each).drop("col")


def token_counts(docs: DataFrame, spec: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document; texts over ``piece_chars`` are spread over tasks."""
    spec = spec or read_tokenizer(VOCABULARY)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = fragment_counts(spec)
        for rows, texts in text_slices(batches):
            tokens = pa.array([counts.text(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), "text")
    is_long = F.length(whole_text()) > piece_chars
    short = rows.filter(~is_long).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return short.unionByName(long_text_counts(rows.filter(is_long), spec, piece_chars))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = token_counts(read_table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
