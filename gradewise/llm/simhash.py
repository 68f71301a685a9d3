"""Near-duplicate documents by SimHash, compared in vertical bit planes.

A fingerprint has 64 bits; near copies differ in a few of them. Two fingerprints
within the radius agree on all but ``radius`` of any ``radius + spare`` pieces
of their bits, so it is enough to compare fingerprints that share all other
pieces. Those are compared 64 pairs at a time: plane k holds bit k of many
fingerprints side by side, and binary counters made of whole words add up the
differing bits of all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected
from ..sources.tables import read_table
from .rows import numbered, stored

BITS = 64
CHUNK = 4096    # fingerprints of one bucket that are compared in one task
_SOME = 1 << 16  # shingle hashes counted at a time, which bounds memory for long texts


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of the word shingles of a text: bit k is set if over half the
    shingles' hashes have it. Texts with fewer words are one shingle; texts
    without words, and NULL, have fingerprint 0."""
    tokens = (text or b"").lower().split()  # of bytes: ASCII letters, ASCII white space
    if not tokens:
        return 0
    shingles = zip(*(tokens[k:] for k in range(min(words, len(tokens)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)),
                         np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SOME):
        part = hashes[start:start + _SOME].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` (id, text) as (id, fingerprint), stored, since it is read several times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])
    return stored(docs.select("id", F.col("text").cast("binary").alias("text"))
                      .mapInArrow(run, "id bigint, fingerprint bigint"), "fingerprints")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of all values, 64 values to a word."""
    lanes = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    lanes[:len(values)] = values
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return planes.view(np.uint64)


def _shifted(planes: np.ndarray, words: np.ndarray, lag: int) -> np.ndarray:
    """The given words of the planes after moving all lanes down by ``lag``."""
    whole, part = divmod(lag, 64)
    low = planes[..., words + whole]
    if not part:
        return low
    high = planes[..., words + whole + 1]
    return (low >> np.uint64(part)) | (high << np.uint64(64 - part))


def near_lanes(planes: np.ndarray, lanes: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Those of ``lanes`` (a mask) whose value differs from the value ``lag`` places on in
    few bits. A word of 64 pairs is dropped once all of them exceed the radius."""
    over = ~np.packbits(lanes, bitorder="little").view(np.uint64)
    words = np.flatnonzero(~over)
    over = over[words]
    count = np.zeros((radius.bit_length(), len(words)), np.uint64)
    for start in range(0, BITS, 8):
        if not len(words):
            break
        some = planes[start:start + 8]
        for carry in some[:, words] ^ _shifted(some, words, lag):
            for k, digit in enumerate(count):
                count[k], carry = digit ^ carry, digit & carry
            over |= carry
        left = np.flatnonzero(~over)
        words, over, count = words[left], over[left], count[:, left]
    word, lane = np.nonzero(np.unpackbits((~over).view(np.uint8), bitorder="little")
                            .reshape(-1, 64))
    return words[word] * 64 + lane


def links(values: np.ndarray, buckets: np.ndarray, radius: int
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of values in one bucket that differ in ``radius`` bits or fewer.

    ``buckets`` is sorted. Each value is compared with the one ``lag`` places on, for
    all buckets at once. Pairs that earlier links already connect are passed over, so
    a large group of near copies costs few comparisons and gives few links.
    """
    count = len(values)
    sizes = np.unique(buckets, return_counts=True)[1]
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(count)  # places left in the bucket
    longest = int(sizes.max(initial=0))
    planes = np.pad(bit_planes(values), ((0, 0), (0, longest // 64 + 2)))
    root = np.arange(count)
    lanes = np.zeros(-(-count // 64) * 64, bool)
    for lag in range(1, longest):
        lanes[:] = False
        lanes[:count - lag] = (room[:-lag] > lag) & (root[:-lag] != root[lag:])
        i = near_lanes(planes, lanes, lag, radius)
        i = i[np.bitwise_count(values[i] ^ values[i + lag]) <= radius]
        if not len(i):
            continue
        yield i, i + lag
        while ((a := root[i]) != (b := root[i + lag])).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]


def linked_prints(prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` of each other.

    Bits are cut into ``radius + spare`` pieces, and fingerprints meet in a bucket for
    each choice of ``spare`` equal pieces. Raise ``spare`` for very many documents: it
    makes more, but much smaller buckets. A bucket of over ``CHUNK`` fingerprints is cut
    into parts, and each pair of parts is compared in a task of its own.
    """
    edges = [round(k * BITS / (radius + spare)) for k in range(radius + spare + 1)]
    pieces = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(pieces, spare)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for k, m in enumerate(masks)])
    rows = prints.select("fingerprint").distinct().withColumn("bucket", F.explode(keys))
    large = (rows.groupBy("bucket").count().where(F.col("count") > CHUNK)
                 .select("bucket", F.ceil(F.col("count") / CHUNK).alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = (rows.join(large, "bucket", "left")
                 .withColumn("parts", F.coalesce("parts", F.lit(1)))
                 .select("fingerprint", "bucket", own.alias("own"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
                 .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"),
                                                   F.greatest("own", "other")).alias("bucket")))

    def compare(table: pa.Table) -> pa.RecordBatch:
        signed = table["fingerprint"].to_numpy()
        pairs = [np.empty((2, 0), np.int64), *links(signed.view(np.uint64),
                                                    table["bucket"].to_numpy(), radius)]
        a, b = signed[np.concatenate(pairs, axis=1).astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the bucket that the last batch ended in, which may go on
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            buckets = held["bucket"].to_numpy()
            if ready := int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0:
                yield compare(held.slice(0, ready))
                held = held.slice(ready)
        if held:
            yield compare(held)

    return (cells.repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(prints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """``prints`` (id, fingerprint) with ``component_id``, the smallest id that can be
    reached over links between fingerprints; NULL where no reachable row has an id."""
    roots = connected(linked_prints(prints, radius, spare))
    first = (prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
                   .join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first",
                           F.coalesce("root", "fingerprint").alias("root")))
    groups = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(first.join(groups, "root").select("fingerprint", "component_id"),
                        "fingerprint")
                  .select("id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with the columns of ``docs``.

    Texts without words, NULL included, are copies of each other. Repeated rows are
    copies too, whatever their ids. An empty table gives no rows.
    """
    rows = numbered(docs, "near_duplicates")
    prints = fingerprints(rows.select(F.col("row_id").alias("id"), F.col("row")["text"]
                                      .alias("text")), words)
    kept = near_duplicates(prints, radius).where("id = component_id").select(
        F.col("id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = read_table(spark, data_dir, "documents")
    prints = fingerprints(docs.select(F.col("doc_id").alias("id"), "text"))
    return near_duplicates(prints).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
