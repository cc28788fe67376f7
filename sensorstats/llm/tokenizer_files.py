"""Reading tokenizer files and cutting batches of text for the tokenizing operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa

#: Characters of text handled at a time inside a task.
SLICE_CHARS = 4_000_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (by default the one in TOKENIZER_DIR), read on the driver.

    Tasks get the text with their function, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_chars() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", chars: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of each batch with about ``chars`` characters (one row at least) and their texts, missing ones empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start, size = 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text) > chars:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
