"""Packing documents into fixed-size token sequences of several lengths.

Each task tokenizes its documents and packs them as they come, so token ids never leave the
task that made them and nothing is shuffled.  A document longer than the longest window is
cut into full windows; what remains, and every shorter document, is routed to the smallest
window it fits (its tier).  Tiers are packed from the longest down: the gap behind a document
takes the largest documents of shorter tiers that fit, and what is then left takes the head of
one more.  Every window is so filled to the last id; only the few ids left at the end of a
task's documents share one padded sequence.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How byte-level BPE splits a text before merging: contractions, words and numbers with their
#: leading space, runs of other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space on which the fast encoder may run out of stack.
LONG_SPACE = re.compile(r"\s{10000}")
TIERS = (128, 256, 512, 1024)
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


def byte_values() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters: printable Latin-1 stands for
    itself, the other bytes follow from U+0100 on in their order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def text_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Text to token ids for a byte-level BPE ``tokenizer.json`` whose ids rank its merges.

    The ids are those of ``tokenizers``, which itself encodes the few texts that hold a special token or
    a very long run of white space."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special, code = {t["content"] for t in spec["added_tokens"]}, byte_values()
    ranks = {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    coder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = cache(lambda: Tokenizer.from_file(tokenizer_file))

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special) or LONG_SPACE.search(text):
            return np.array(exact().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(coder.encode_ordinary(text), dtype="<u4")

    return encode


class Packer:
    """Packs documents into windows.  Holds one block of documents at a time."""

    def __init__(self, tiers: tuple[int, ...], first_sequence: int, step_tokens: int) -> None:
        self.tiers, self.next, self.step_tokens = sorted(tiers), first_sequence, step_tokens
        self.first, self.ids, self.waiting = first_sequence, {}, 0
        self.pool: list[tuple[int, int, int]] = []  # (length, document, start), ascending
        self.full: defaultdict[int, int] = defaultdict(int)  # windows written, by their length
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        n, most, key = len(ids), self.tiers[-1], len(self.ids)
        self.ids[key] = (doc_id, ids)
        for start in range(0, n - most + 1, most):
            self._write([(most, key, start)], most)
        if n % most:
            insort(self.pool, (n % most, key, n - n % most))
        self.waiting += n

    def _write(self, pieces: list[tuple[int, int, int]], window: int) -> None:
        group = self.full[window] // max(1, self.step_tokens // window)  # equal tokens in every step
        self.full[window] += 1
        offset = 0
        for n, key, start in pieces:
            doc_id, ids = self.ids[key]
            self.rows.append((doc_id, start, n, zlib.crc32(ids[start:start + n].tobytes()), len(ids), self.next,
                              offset, window, self.first + group * len(self.tiers) + self.tiers.index(window)))
            offset += n
        self.next += 1

    def flush(self, last: bool = False) -> list[tuple]:
        """Pack what waits and return the finished rows.  Unless ``last``, the remainder too
        small for a window waits for the next block."""
        held = []
        while self.pool:
            n, key, start = self.pool.pop()
            window = next(t for t in self.tiers if t >= n)
            pieces, gap = [(n, key, start)], window - n
            while gap and self.pool:
                at = bisect_right(self.pool, (gap, float("inf"), 0)) - 1
                if at >= 0:
                    pieces.append(self.pool.pop(at))
                    gap -= pieces[-1][0]
                else:  # all are longer than the gap: it takes the head of the shortest
                    n, key, start = self.pool.pop(0)
                    pieces.append((gap, key, start))
                    insort(self.pool, (n - gap, key, start + gap))
                    gap = 0
            if gap and not last:
                held = pieces
            elif gap:  # the end: close shorter windows as far as the ids reach
                for size in reversed(self.tiers):
                    while sum(p[0] for p in pieces) >= size:
                        head, room = [], size
                        while room:
                            n, key, start = pieces.pop(0)
                            head.append((min(n, room), key, start))
                            if n > room:
                                pieces.insert(0, (n - room, key, start + room))
                            room -= head[-1][0]
                        self._write(head, size)
                if pieces:
                    self._write(pieces, self.tiers[-1])
            else:
                self._write(pieces, window)
        rows, self.rows = self.rows, []
        kept = {key: self.ids[key] for _, key, _ in held}
        renamed = {key: i for i, key in enumerate(kept)}
        self.ids = {renamed[key]: x for key, x in kept.items()}
        self.pool = sorted((n, renamed[key], start) for n, key, start in held)
        self.waiting = 0
        return rows


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, tiers: tuple[int, ...] = TIERS,
                   end_id: int = 0, step_tokens: int = 8192, block_tokens: int = 1_000_000) -> DataFrame:
    """The pieces of all documents (``doc_id, text``) in packed sequences; columns as
    :data:`PIECES`.

    A document is its token ids followed by ``end_id``; every id lies in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.  ``window``
    is the length the sequence fills or, for the last one of a task, is padded to.  Sequences
    of one ``step_group`` hold ``step_tokens`` ids together and share one window, so training
    steps are even.  Null texts count as empty and become a single ``end_id``; repeated rows are
    packed each on their own; an empty table gives no rows.  Sequence ids follow the input's
    partitions, which a repeated task keeps.

    ``tokenizer_file`` must be readable on the executors; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(path), np.array([end_id], dtype="<u4")
        packer = Packer(tiers, TaskContext.get().partitionId() << 36, step_tokens)
        frame = lambda rows: pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                packer.add(None if pd.isna(doc_id) else doc_id,
                           np.concatenate([encode(text), end]) if isinstance(text, str) and text else end)
                if packer.waiting >= block_tokens:
                    yield frame(packer.flush())
        yield frame(packer.flush(last=True))

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInPandas(pack, PIECES)
