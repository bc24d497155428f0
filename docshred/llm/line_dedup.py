"""Dropping lines that several documents share, through a sharded minimal perfect hash.

The distinct keys of repeated lines are cut into shards by their leading hash bits.  Each shard is
indexed by a minimal perfect hash, which gives every key its own place in three plain arrays: a
fingerprint, the number of documents with the line, and the first of them.  Documents then look
their lines up in these arrays; no line is joined or grouped by itself, so a line that a third of
all documents share costs no more than any other.

The arrays of as many shards as fit ``INDEX_BYTES`` are sent to the tasks at a time.  A larger index
takes several waves, each of which reads only the line hashes that belong to its own shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from docshred.session import fresh_path, stage

WHITE = " \t\n\x0b\x0c\r"
#: Lines aimed at in a shard, and the bytes of index arrays that tasks hold at a time.
SHARD_LINES, INDEX_BYTES = 250_000, 128 << 20
#: Line hashes a task holds before it sums them up.
HELD = 4_000_000
#: The arrays of a shard; fingerprints are the whole 64-bit hashes, so no other line passes for one.
ARRAYS = {"prints": "<u8", "documents": "<u4", "firsts": "<i8"}
SHARD = "shard int, sizes array<long>, words binary, prints binary, documents binary, firsts binary"
LINES = "doc_id long, text_hash long, wave int, places binary, hashes binary"


def line_hashes(text: str, least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, from 0, and 64-bit hashes of the lines whose key has at least ``least_chars``
    code points.  A key is the line without white space at its ends, ASCII letters lower-cased."""
    keys = [line.strip(WHITE) for line in text.split("\n")]
    places = [i for i, key in enumerate(keys) if len(key) >= least_chars]
    hashes = (xxh3_64_intdigest(keys[i].encode("utf-8", "surrogatepass").lower()) for i in places)
    return np.array(places, dtype="<i4"), np.fromiter(hashes, dtype="<u8", count=len(places))


def bit_places(keys: np.ndarray, level: int, bits: np.ndarray | int) -> np.ndarray:
    """A number below ``bits`` for every key, another one at each level."""
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.asarray(bits, dtype=np.uint64)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys: the sizes of its levels in bits, and all their bits in
    words of 64.

    A level has a bit set where exactly one key falls; the other keys go on to the next level.  The
    slot of a key is the number of bits set before its own."""
    sizes, words = [], [np.zeros(0, dtype="<u8")]
    for level in count():
        if not len(keys):
            return np.array(sizes, dtype=np.int64), np.concatenate(words)
        sizes.append(-(-2 * len(keys) // 64) * 64)
        places = bit_places(keys, level, sizes[-1])
        alone = np.bincount(places, minlength=sizes[-1]) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[places]]


class PerfectHashes:
    """The perfect hashes of several shards, one behind the other: ``sizes`` holds a row for each."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.starts = np.cumsum(sizes.ravel()).reshape(sizes.shape) - sizes
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def slots(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """The slot of every key in its shard.  A key that isn't there gets any slot, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shard[left], level] > 0]
            at = self.starts[shard[left], level] + bit_places(keys[left], level, self.sizes[shard[left], level])
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = self.ranks[at[hit] >> 6] + before[hit]
            left = left[~hit]
        return found


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard, as :data:`SHARD`, of the lines in two documents or more; ``shards`` is a
    power of two."""
    cuts = np.arange(1, shards, dtype=np.uint64) * np.uint64((1 << 64) // shards)

    def summed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per task and shard the distinct lines, the number of their documents and the first one."""
        def rows() -> pd.DataFrame:
            hashes, docs = np.concatenate(held), np.repeat(np.array(ids, dtype="<i8"), [len(x) for x in held])
            order = np.lexsort((docs, hashes))
            prints, at, n = np.unique(hashes[order], return_index=True, return_counts=True)
            parts = zip(*(np.split(x, np.searchsorted(prints, cuts)) for x in (prints, n.astype("<u4"), docs[order][at])))
            return pd.DataFrame([(i, *(x.tobytes() for x in part)) for i, part in enumerate(parts) if len(part[0])],
                                columns=["shard", *ARRAYS])

        held, ids, size = [], [], 0
        for batch in batches:
            for doc_id, hashes in zip(batch["doc_id"], batch["hashes"]):
                held.append(np.unique(np.frombuffer(hashes, dtype="<u8")))
                ids.append(doc_id)
                size += len(held[-1])
                if size > HELD:
                    yield rows()
                    held, ids, size = [], [], 0
        if held:
            yield rows()

    def build(group: pd.DataFrame) -> pd.DataFrame:
        prints, n, firsts = (np.frombuffer(b"".join(group[c]), dtype=kind) for c, kind in ARRAYS.items())
        order = np.lexsort((firsts, prints))
        prints, at = np.unique(prints[order], return_index=True)
        n, firsts = np.add.reduceat(n[order], at, dtype=np.int64), firsts[order][at]
        arrays = prints[n > 1], np.minimum(n[n > 1], 0xFFFFFFFF).astype("<u4"), firsts[n > 1]
        sizes, words = perfect_hash(arrays[0])
        slots = PerfectHashes(sizes[None, :], words).slots(arrays[0], np.zeros(len(arrays[0]), dtype=np.int64))
        return pd.DataFrame([(group["shard"].iloc[0], sizes, words.tobytes(), *(x[np.argsort(slots)].tobytes() for x in arrays))],
                            columns=["shard", "sizes", "words", *ARRAYS])

    return stage(lines.select("doc_id", "hashes").mapInPandas(summed, "shard int, prints binary, documents binary, firsts binary")
                 .groupBy("shard").applyInPandas(build, SHARD), "line-index")


def repeated_lines(lines: DataFrame, index: pd.DataFrame, shards: int, least_documents: int) -> DataFrame:
    """``doc_id, text_hash, dropped`` for documents with lines that ``least_documents`` or more hold and
    an earlier document keeps; ``dropped`` tells for each line, up to the last such one, whether it is one."""
    index = index.sort_values("shard")
    sizes = np.zeros((len(index), max(map(len, index["sizes"]), default=0)), dtype=np.int64)
    for row, levels in zip(sizes, index["sizes"]):
        row[:len(levels)] = levels
    arrays = {c: np.frombuffer(b"".join(index[c]), dtype=kind) for c, kind in {"words": "<u8", **ARRAYS}.items()}
    sent = lines.sparkSession.sparkContext.broadcast((index["shard"].to_numpy(), sizes, arrays))

    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, sizes, arrays = sent.value
        hashed = PerfectHashes(sizes, arrays["words"])
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["hashes"]), dtype="<u8")
            counts = (batch["hashes"].map(len) // 8).to_numpy()
            owner = np.repeat(batch["doc_id"].to_numpy(), counts)
            shard = np.searchsorted(numbers, (keys // np.uint64((1 << 64) // shards)).astype(np.int64))
            known = np.flatnonzero(shard < len(numbers))
            slots = hashed.slots(keys[known], shard[known])
            known, slots = known[slots >= 0], slots[slots >= 0]
            hit = ((arrays["prints"][slots] == keys[known]) & (arrays["documents"][slots] >= least_documents)
                   & (arrays["firsts"][slots] < owner[known]))
            drop = np.zeros(len(keys), dtype=bool)
            drop[known[hit]] = True
            masks = []
            for places, found in zip(batch["places"], np.split(drop, np.cumsum(counts)[:-1])):
                places = np.frombuffer(places, dtype="<i4")[found]
                masks.append(np.isin(np.arange(places[-1] + 1), places) if len(places) else None)
            out = pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "dropped": masks})
            yield out[out["dropped"].notna()]

    found = stage(lines.mapInPandas(look_up, "doc_id long, text_hash long, dropped array<boolean>"), "repeated-lines")
    sent.destroy()
    return found


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2,
                        index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs`` (``doc_id``, an integer, and ``text``).

    A line whose key (see :func:`line_hashes`) is found in ``least_documents`` documents stays in the
    one with the smallest ``doc_id``, as often as it stands there, and is dropped from the others.
    ``n_lines`` counts lines before dropping; the remaining ones are joined by ``\\n``.  Null and empty
    texts are one empty line.  Texts of any length are read whole.  Rows without a ``doc_id`` stay as they
    are; rows that share one count as one document and keep each other's lines.  An empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_hashes(text, least_chars) for text in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "wave": 0,
                                "places": [x.tobytes() for x, _ in found], "hashes": [x.tobytes() for _, x in found]})
            yield out[out["hashes"].map(len) > 0]

    lines = stage(docs.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                  .mapInPandas(read, LINES), "lines")
    total = lines.agg(F.sum(F.length("hashes") / 8)).first()[0] or 0
    shards = 1 << min(20, max(6, math.ceil(math.log2(max(1, total) / SHARD_LINES))))
    index = index_lines(lines, shards)
    size = index.agg(F.sum(sum((F.length(c) for c in ("words", *ARRAYS)), F.lit(0)))).first()[0] or 0
    waves = max(1, math.ceil(size / index_bytes))

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The lines of every document by wave."""
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                hashes, places = np.frombuffer(row.hashes, dtype="<u8"), np.frombuffer(row.places, dtype="<i4")
                wave = (hashes // np.uint64((1 << 64) // shards)).astype(np.int64) * waves // shards
                rows += [(row.doc_id, row.text_hash, w, places[wave == w].tobytes(), hashes[wave == w].tobytes()) for w in np.unique(wave)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "wave", "places", "hashes"])

    if waves > 1:  # each wave then reads only its own lines
        path = fresh_path(docs.sparkSession, "lines-by-wave")
        lines.mapInPandas(cut, LINES).write.partitionBy("wave").parquet(path)
        lines = docs.sparkSession.read.parquet(path)
    found = [repeated_lines(lines.filter(F.col("wave") == w), index.filter(F.floor(F.col("shard") * waves / shards) == w).toPandas(),
                            shards, least_documents) for w in range(waves)]
    # Waves judge different lines of one document: a line goes if any of them drops it.
    either = lambda a, b: F.zip_with(a, b, lambda x, y: F.coalesce(x, F.lit(False)) | F.coalesce(y, F.lit(False)))
    dropped = (reduce(DataFrame.union, found).groupBy(F.col("doc_id").alias("id"), "text_hash")
               .agg(F.reduce(F.collect_list("dropped"), F.array().cast("array<boolean>"), either).alias("dropped")))
    # Written first: its size is then known, and a short list reaches the texts without shuffling them.
    dropped = stage(dropped, "dropped-lines")
    lines_of = F.split("text", "\n")
    gone = F.coalesce("dropped", F.array().cast("array<boolean>"))
    return (docs.join(dropped, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
            .select("doc_id", F.size(lines_of).cast("long").alias("n_lines"),
                    F.size(F.filter(gone, lambda x: x)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.filter(lines_of, lambda x, i: ~F.coalesce(F.get("dropped", i), F.lit(False))), "\n")).alias("text")))
