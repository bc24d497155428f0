"""Near-duplicate documents by an exact Jaccard join on word shingles.

All shingles of the corpus have one global order, common ones last.  Two sets with a Jaccard
similarity of 0.8 share a shingle among the first fifth of either, so only documents that meet
there are candidates.  The order is cut into fragments; the overlap of a candidate pair is
counted fragment by fragment and summed, unless sketches of the two sets already rule it out.

A group of thousands of near copies would give millions of pairs.  Only components are asked
for, so documents meeting at a shingle are first compared with one of them, the leader.  What
that links is one component and needs no further comparison.  Then each component is compared
with the document of another that its sketches put nearest, which links most of those that
belong together; last, every pair that meets at a shingle, but still lies in different components,
is compared.  The components are therefore the same as if all pairs had been.  Exact copies are
joined beforehand by a digest of their set.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from docshred.operators.graph import linked_components
from docshred.session import stage

WORDS = 5
#: Similarity in percent.
SIMILAR = 80
#: Fragments of the order in which overlaps are counted; a fragment's shingles are told apart by
#: the next 32 bits of their hash.
FRAGMENTS = 16
#: Shingles in at least this many documents count as common, more if they would exceed MOST_COMMON.
COMMON = 12
MOST_COMMON = 4_000_000
#: Bits of the filter that picks the documents whose sets are compared.
FILTER_BITS = 27
#: The most bits of the filter of rare shingles that several documents hold, a power of two.
MOST_SHARED_BITS = 30
#: Shingles a task holds before it counts them.
HELD = 4_000_000
#: A shingle where more documents meet carries their sketches into the join.
CROWD = 64
SKETCH = tuple(f"s{i}" for i in range(8))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles, ASCII letters lower-cased.  A
    shorter text is one shingle; one without words has none."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - WORDS + 1
    mixed = hashes[:n].copy()
    for i in range(1, WORDS):
        mixed *= _MIX
        mixed += hashes[i:i + n]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_key(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def parity_sketch(shingles: np.ndarray, bits: int = 512) -> np.ndarray:
    """``bits`` (a power of two) bits, each the parity of the shingles that fall on it.  Two sketches
    differ in at most as many bits as their sets differ in shingles."""
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def long_sketch(shingles: np.ndarray) -> bytes | None:
    """A sketch with at least a bit for each shingle; None for sets that 512 bits are enough for.  In a
    larger set so many shingles share a bit that 512 bits hardly tell it from any other."""
    bits = 1 << max(0, len(shingles) - 1).bit_length()
    return parity_sketch(shingles, bits).tobytes() if bits > 512 else None


def differing_bits(one: bytes, other: bytes) -> int:
    """In how many bits two long sketches differ, after folding the longer to the length of the other."""
    short, long = sorted((np.frombuffer(one, dtype=np.uint8), np.frombuffer(other, dtype=np.uint8)), key=len)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(short ^ long).sum())


def prefix_length(n: int) -> int:
    return n - (SIMILAR * n + 99) // 100 + 1


def spread_out(shingles: np.ndarray) -> np.ndarray:
    """Other names for shingles, one each.  Those counted are nearly all in the lowest third of the hash
    range; their new names fill the whole range, so fragments and filters are used evenly."""
    return shingles * np.uint64(3)


PACKED = "fragment int, once binary, shingles binary, counts binary"


def packed_counts(held: list[np.ndarray], spread: int) -> list[tuple]:
    """Rows as :data:`PACKED`: the shingles, as :func:`spread_out` names them, of each of ``spread`` fragments
    of the hash range, those held once and those held several times, with their counts.  A
    shingle takes 40 bits, after the 8 that the fragment says at least."""
    pack = lambda shingles: (shingles >> np.uint64(16)).astype("<u8").view("u1").reshape(-1, 8)[:, :5].tobytes()
    shingles, counts = np.unique(spread_out(np.concatenate(held)), return_counts=True)
    cuts = np.searchsorted(shingles, np.arange(1, spread, dtype=np.uint64) * np.uint64((1 << 64) // spread))
    return [(i, pack(x[n == 1]), pack(x[n > 1]), np.minimum(n[n > 1], 65535).astype("<u2").tobytes())
            for i, (x, n) in enumerate(zip(np.split(shingles, cuts), np.split(counts, cuts)))]


def unpacked_counts(group: pd.DataFrame, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of one fragment, as their 48 leading bits, and their counts over all tasks."""
    parts = np.frombuffer(b"".join([*group["once"], *group["shingles"]]), dtype="u1").reshape(-1, 5)
    wide = np.zeros((len(parts), 8), dtype="u1")
    wide[:, :5] = parts
    many = np.frombuffer(b"".join(group["counts"]), dtype="<u2")
    shingles, at = np.unique(wide.view("<i8").ravel(), return_inverse=True)
    n = np.bincount(at, weights=np.concatenate([np.ones(len(parts) - len(many)), many]), minlength=len(shingles))
    return shingles + (int(group["fragment"].iloc[0]) * ((1 << 48) // spread) >> 40 << 40), n


def document_sets(docs: DataFrame, spread: int) -> DataFrame:
    """Two kinds of rows from one reading of the texts: ``doc_id, n, key`` and the sketches of every document
    (the long one once for a set and task), and per task ``fragment, once, shingles, counts``: shingles near the start of the order, those of
    one document and those of several with their counts.  There are ``spread`` fragments (a power
    of two from 256 up), so none grows with the corpus."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, seen = [], 0, set()

        def counted() -> pd.DataFrame:
            return (pd.DataFrame(packed_counts(held, spread), columns=["fragment", "once", "shingles", "counts"])
                    .assign(**dict.fromkeys(("doc_id", "n", "key", *SKETCH, "parity")))[columns])

        columns = ["doc_id", "n", "key", *SKETCH, "parity", "fragment", "once", "shingles", "counts"]
        for batch in batches:
            rows, sketches = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text)
                sketches.append(parity_sketch(found))
                key = set_key(found) if len(found) and not pd.isna(doc_id) else None
                new = key is not None and key not in seen
                rows.append((doc_id, len(found), key, long_sketch(found) if new else None))
                if new:
                    seen.add(key)
                    held.append(found[:counted_length(len(found))])
                    size += len(held[-1])
            out = pd.DataFrame({"doc_id": [r[0] for r in rows], "n": [r[1] for r in rows],
                                "key": pd.array([r[2] for r in rows], dtype="Int64"), "parity": [r[3] for r in rows],
                                **dict(zip(SKETCH, np.stack(sketches).T if rows else [[]] * len(SKETCH)))})
            yield out.assign(fragment=None, once=None, shingles=None, counts=None)[columns]
            if size > HELD:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stage(docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n long, key long, {', '.join(f'{x} long' for x in SKETCH)}, "
             f"parity binary, {PACKED}"), "shingle-sets")


def counted_length(n: int) -> int:
    """How many of a set's ``n`` shingles, by hash, are counted over the corpus."""
    return 3 * prefix_length(n) // 2


def shared_bits(spread: int) -> int:
    """Bits of the filter of shared shingles, a power of two.  It grows with the corpus, as ``spread`` does:
    a full filter would let every shingle pass."""
    return min(MOST_SHARED_BITS, 18 + spread.bit_length())


def slot_bits(shingles: np.ndarray, spread: int) -> bytes:
    """One fragment of the filter of shared shingles: a bit for each of ``shingles``, given as 48 leading bits."""
    bits = shared_bits(spread)
    slots = (shingles >> (48 - bits)) % ((1 << bits) // spread)
    return np.packbits(np.bincount(slots, minlength=(1 << bits) // spread) > 0).tobytes()


def common_shingles(sets: DataFrame, spread: int) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Shingles (48 leading bits) in many documents, sorted, with their level, the binary logarithm
    of their count; at most MOST_COMMON leave the executors.  And a filter of bounded size, a row of bits for
    each fragment: a bit for the leading bits of every counted shingle that occurs in several documents."""
    parts = sets.filter("fragment IS NOT NULL").select("fragment", "once", "shingles", "counts")
    total = parts.agg(F.sum(F.length("once") / 5 + F.length("shingles") / 5)).first()[0] or 0
    least = max(COMMON, math.ceil(total / MOST_COMMON))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        shingles, n = unpacked_counts(group, spread)
        return pd.DataFrame({"fragment": group["fragment"].iloc[:1].to_numpy(), "bits": [slot_bits(shingles[n > 1], spread)],
                             "names": [shingles[n >= least].astype("<i8").tobytes()],
                             "levels": [np.log2(n[n >= least]).astype("i1").tobytes()]})

    found = sorted(parts.groupBy("fragment").applyInPandas(count, "fragment int, bits binary, names binary, levels binary").collect())
    shared = np.zeros((spread, (1 << shared_bits(spread)) // spread // 8), dtype=np.uint8)
    for row in found:
        shared[row.fragment] = np.frombuffer(row.bits, dtype=np.uint8)
    return ((np.frombuffer(b"".join(r.names for r in found), dtype="<u8"), np.frombuffer(b"".join(r.levels for r in found), dtype="i1")),
            shared)


def postings(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key, n, rare, counted, first``: for every distinct set its first shingles in the global order, of
    which the first ``rare`` are not common and the first ``counted`` of these were counted."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (names, levels), seen = sent.value, set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                key = set_key(found) if len(found) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                n = rare = len(found)
                counted = counted_length(n)
                if len(names):
                    short = spread_out(found) >> np.uint64(16)
                    near = np.minimum(np.searchsorted(names, short), len(names) - 1)
                    level = np.where(names[near] == short, levels[near], 0)
                    counted = int((level[:counted] == 0).sum())
                    found, rare = found[np.argsort(level, kind="stable")], int((level == 0).sum())
                rows.append((key, n, min(rare, prefix_length(n)), min(counted, prefix_length(n)), found[:prefix_length(n)].view(np.int64)))
            yield pd.DataFrame(rows, columns=["key", "n", "rare", "counted", "first"])

    posted = stage(docs.filter("doc_id IS NOT NULL").select("text").mapInPandas(run, "key long, n int, rare int, counted int, first array<long>"), "postings")
    sent.destroy()
    return posted


def uncounted_shingles(posted: DataFrame, spread: int) -> np.ndarray:
    """A filter like that of :func:`common_shingles` for the posted shingles that were not counted, as sets
    with many common shingles have.  Any of them may be in several sets."""
    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.asarray(first[counted:rare], dtype=np.int64).view(np.uint64)
                    for first, counted, rare in zip(batch["first"], batch["counted"], batch["rare"])]
            if held:
                yield pd.DataFrame(packed_counts(held, spread), columns=["fragment", "once", "shingles", "counts"])

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fragment": group["fragment"].iloc[:1].to_numpy(), "bits": [slot_bits(unpacked_counts(group, spread)[0], spread)]})

    bits = np.zeros((spread, (1 << shared_bits(spread)) // spread // 8), dtype=np.uint8)
    late = posted.filter("counted < rare").select("counted", "rare", "first")
    if not late.isEmpty():
        for fragment, part in late.mapInPandas(pack, PACKED).groupBy("fragment").applyInPandas(mark, "fragment int, bits binary").collect():
            bits[fragment] = np.frombuffer(part, dtype=np.uint8)
    return bits


def meeting_places(posted: DataFrame, shared: Broadcast) -> DataFrame:
    """``shingle, key, place, is_rare`` for the posted shingles, without rare ones that only one set holds, by
    the filter ``shared``, bytes of bits.  ``place`` has the size of the set and, in its lower half, the
    shingle's place in the order."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            length = batch["first"].map(len).to_numpy()
            shingles = np.concatenate(batch["first"].to_numpy()).astype(np.int64)
            at = np.arange(len(shingles)) - np.repeat(np.cumsum(length) - length, length)
            rare = at < np.repeat(batch["rare"].to_numpy(), length)
            slot = (spread_out(shingles.view(np.uint64)) >> np.uint64(65 - (8 * len(shared.value)).bit_length())).astype(np.int64)
            kept = ~rare | ((shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0)
            row = np.repeat(np.arange(len(batch)), length)[kept]
            yield pd.DataFrame({"shingle": shingles[kept], "key": batch["key"].to_numpy()[row],
                                "place": (batch["n"].to_numpy(dtype=np.int64)[row] << 32) + at[kept], "is_rare": rare[kept]})

    return posted.mapInPandas(run, "shingle long, key long, place long, is_rare boolean")


def may_link(n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """False where two sets cannot be similar if this is the first shingle they share: their sizes
    differ too much, or too few shingles follow."""
    most = F.least(n - at, other_n - other_at)
    return ((100 * F.least(n, other_n) >= SIMILAR * F.greatest(n, other_n))
            & ((100 + SIMILAR) * most >= SIMILAR * (n + other_n)))


def sketched(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``pairs`` (``a, b`` and more) without those that their sizes or sketches show not to be similar, and
    with ``differ``, the number of bits in which the sketches differ."""
    side = lambda x: names.select(F.col("key").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", *SKETCH)])
    return (pairs.join(side("a"), "a").join(side("b"), "b").filter(near_sketches("_a", "_b"))
            .select(*pairs.columns, differing("_a", "_b").alias("differ")))


def sifted(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``pairs`` (``a, b`` and more) without those of large sets that their long sketches, in ``members``, show not to
    be similar.  Sets are far larger than their sketches, so few should be moved in vain."""
    asked = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    known = (members.filter("parity IS NOT NULL").select("key", "n", "parity").join(asked, "key", "left_semi")
             .groupBy("key").agg(F.first("n").alias("n"), F.first("parity").alias("parity")))
    columns = pairs.columns
    side = lambda x: known.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))

    def near(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [one is None or other is None or (100 + SIMILAR) * differing_bits(one, other) <= (100 - SIMILAR) * (n + m)
                    for one, other, n, m in zip(batch["parity_a"], batch["parity_b"], batch["n_a"], batch["n_b"])]
            yield batch.loc[np.array(kept, dtype=bool), columns]

    return pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").mapInPandas(near, pairs.schema)


def differing(a: str, b: str) -> Column:
    """In how many bits two sketches differ; columns are named by the suffixes."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(s + a).bitwiseXOR(F.col(s + b))) for s in SKETCH])


def near_sketches(a: str, b: str) -> Column:
    """Whether two sketches allow for similar sets; columns are named by the suffixes."""
    n, m = F.col("n" + a), F.col("n" + b)
    return ((100 * F.least(n, m) >= SIMILAR * F.greatest(n, m))
            & ((100 + SIMILAR) * differing(a, b) <= (100 - SIMILAR) * (n + m)))


def apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` (``a, b`` and more) whose sets lie in different components, with these as ``part_a`` and ``part_b``.
    ``parts`` holds ``node, component``; a set that it lacks is a component of its own."""
    side = lambda x: parts.select(F.col("node").alias(x), F.col("component").alias(f"part_{x}"))
    return (pairs.drop("part_a", "part_b").join(side("a"), "a", "left").join(side("b"), "b", "left")
            .withColumns({f"part_{x}": F.coalesce(f"part_{x}", x) for x in "ab"}).filter("part_a != part_b"))


def nearest_pairs(pairs: DataFrame) -> DataFrame:
    """For each component in ``pairs``, as :func:`apart` returns them, the pair whose sketches differ least."""
    ends = pairs.select("part_a", "a", "b", "differ").union(pairs.select("part_b", "a", "b", "differ"))
    return (ends.groupBy("part_a").agg(F.min(F.struct("differ", "a", "b")).alias("best"))
            .select("best.a", "best.b").distinct())


def similar_pairs(docs: DataFrame, names: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` (keys of sets) whose sets are similar enough.  ``names``
    holds ``key, doc_id``, one document for each set.

    Overlaps are counted per fragment of the order and summed, in one row for a pair.  Only documents that
    pass a filter of fixed size, made from the pairs' documents, are cut into fragments."""
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    bits = (pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct().join(names, "key")
            .groupBy(F.shiftright(slot, 5).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")).toPandas())
    wanted = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    wanted[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        for batch in batches:
            place, rows = batch["place"].to_numpy(dtype=np.int64), []
            chosen = (sent.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 > 0
            for text in batch["text"][chosen]:
                found = shingle_set(text)
                if len(found):
                    short = (found >> np.uint64(28)).astype(np.uint32).view(np.int32)
                    rows.append((set_key(found), len(found), np.split(short, np.searchsorted(found, starts))))
            yield pd.DataFrame(rows, columns=["key", "n", "parts"])

    cuts = stage(docs.filter("doc_id IS NOT NULL").select("text", slot.alias("place"))
                 .mapInPandas(cut, "key long, n int, parts array<array<int>>"), "fragments")
    sent.destroy()
    side = lambda x: cuts.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("parts").alias(f"parts_{x}"))
    shared = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y))), F.lit(0), lambda x, y: x + y)
    # A set may have come from several documents.
    return (pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
            .filter((100 + SIMILAR) * shared >= SIMILAR * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents whose shingle sets have a Jaccard similarity of at least 0.8 are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Null texts and texts without
    words have no shingles and link with nothing.  Rows with a null ``doc_id`` link with nothing
    and have a null component.  Repeated rows each give a row; an empty table gives none."""
    docs = docs.select("doc_id", "text")
    spread = 1 << min(20, max(8, math.ceil(math.log2(max(1, docs.count()) / 2000))))
    sets = document_sets(docs, spread)
    members = sets.filter("fragment IS NULL")
    names = stage(members.filter("key IS NOT NULL").groupBy("key")
                  .agg(F.min("doc_id").alias("doc_id"), *[F.max(c).alias(c) for c in ("n", *SKETCH)]), "set-names")
    common, several = common_shingles(sets, spread)
    posted = postings(docs, common)
    shared = docs.sparkSession.sparkContext.broadcast(np.bitwise_or(several, uncounted_shingles(posted, spread), out=several).ravel())
    first = meeting_places(posted, shared)

    # The leader is the document where the shingle comes first in the order: it has the fewest rare
    # shingles of its own, so in a group of edited copies it is nearest to what they have in common.
    early = F.min_by(F.struct("key", "place"), F.shiftleft(F.col("place").bitwiseAND(0xFFFFFF), 40).bitwiseOR(F.shiftrightunsigned("key", 24)))
    # Few documents hold a rare shingle, so they may meet in one task, and up to CROWD of them in one row.  Those of
    # a common one may be a third of the corpus: their leader is found by partial minima and joined back.
    group = Window.partitionBy("shingle")
    few = (first.filter("is_rare").select("shingle", "key", "place", early.over(group).alias("leader"), F.count("*").over(group).alias("size"),
                                          (F.min("key").over(group) < F.max("key").over(group)).alias("several"))
           .filter("several").groupBy("shingle", F.when(F.col("size") > CROWD, F.col("key")).alias("alone"))
           .agg(F.first("leader").alias("leader"), F.collect_set(F.struct("key", "place")).alias("all")))
    many = first.filter("NOT is_rare").select("shingle", "key", "place")
    leaders = (many.groupBy("shingle").agg(early.alias("leader"), F.min("key").alias("least"), F.max("key").alias("last"))
               .filter("least != last").select("shingle", "leader"))
    met = stage(few.union(many.join(leaders, "shingle").select("shingle", "key", "leader", F.array(F.struct("key", "place")))), "meetings")
    shared.destroy()

    n, at = lambda x: F.shiftright(x["place"], 32), lambda x: x["place"].bitwiseAND(0xFFFFFFFF)
    one, leader = F.col("one"), F.col("leader")
    # Where few documents meet, their pairs are made from the row, without another shuffle.
    pairs = (met.filter("alone IS NULL").select("leader", "all", F.explode("all").alias("one"))
             .select("leader", "one", F.explode(F.filter("all", lambda y: (one["key"] < y["key"]) & may_link(n(one), at(one), n(y), at(y)))["key"]).alias("b"))
             .select(one["key"].alias("a"), "b", leader["key"].isin(one["key"], F.col("b")).alias("leads")))
    to_leader = (met.filter("alone IS NOT NULL").select("leader", F.col("all")[0].alias("one")).filter(one["key"] != leader["key"])
                 .select(F.least(one["key"], leader["key"]).alias("a"), F.greatest(one["key"], leader["key"]).alias("b"), F.lit(True).alias("leads")))
    near = stage(sketched(pairs.union(to_leader).groupBy("a", "b").agg(F.max("leads").alias("leads")), names), "candidates")
    led = stage(sifted(near.filter("leads").select("a", "b"), members), "pairs")
    links = stage(similar_pairs(docs, names, led), "links")

    parts = linked_components(links)
    crowds = stage(met.filter("alone IS NOT NULL").select("shingle", F.col("all")[0].alias("one"))
                   .select("shingle", one["key"].alias("key"), n(one).alias("n"), at(one).alias("at"))
                   .join(parts, F.col("key") == F.col("node"), "left")
                   .select("shingle", "key", "n", "at", F.coalesce("component", "key").alias("part")), "crowds")
    # Every pair of two parts has a side outside of the shingle's largest part.
    sizes = crowds.groupBy("shingle", "part").agg(F.count("*").alias("size"))
    largest = (sizes.groupBy("shingle").agg(F.max_by("part", "size").alias("largest"), F.count("*").alias("parts"))
               .filter("parts > 1").drop("parts"))
    crowded = crowds.join(largest, "shingle").join(names.select("key", *SKETCH), "key")
    small = crowded.filter("part != largest").drop("largest")
    small = small.select("shingle", *[F.col(c).alias(f"{c}_s") for c in small.columns if c != "shingle"])
    across = (small.join(crowded, "shingle")
              .filter((F.col("part") != F.col("part_s")) & ((F.col("part") == F.col("largest")) | (F.col("key") < F.col("key_s")))
                      & may_link(F.col("n"), F.col("at"), F.col("n_s"), F.col("at_s")) & near_sketches("", "_s"))
              .select(F.least("key", "key_s").alias("a"), F.greatest("key", "key_s").alias("b"), differing("", "_s").alias("differ")))
    rest = apart(near.filter("NOT leads").select("a", "b", "differ"), parts).select("a", "b", "differ").union(across).distinct()
    rest = stage(apart(sifted(stage(rest.join(led, ["a", "b"], "left_anti"), "candidates"), members), parts), "pairs")
    if not rest.isEmpty():
        links = links.union(stage(similar_pairs(docs, names, stage(nearest_pairs(rest), "nearest")), "links"))
        parts = linked_components(links)
        rest = stage(apart(rest, parts).select("a", "b"), "pairs")
        if not rest.isEmpty():
            parts = linked_components(links.union(similar_pairs(docs, names, rest)))

    whole = names.join(parts, F.col("key") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "key").alias("part"))
    found = (whole.join(whole.groupBy("part").agg(F.min("doc_id").alias("component_id")), "part").select("key", "component_id"))
    return (members.join(found, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
