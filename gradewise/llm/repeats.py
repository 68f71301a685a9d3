"""Passages that repeat themselves: runs of words with a period.

A run is a stretch of words that equals itself when moved on by its period, as long as
possible, and at least four periods long. Runs are found with string synchronising sets
(Kempa and Kociumaka, "String Synchronizing Sets", 2019), one for each power of two:

- A window of ``scale`` words gets a hash. A position is selected if its hash or the one
  ``scale`` places on is the least of all between them. This depends on the next
  ``2 * scale`` words only, so equal passages have positions selected alike.
- Selected positions that are followed by the same ``2 * scale`` words, one to two times
  ``scale`` apart, propose their distance as a period. Every run whose period is in that
  range proposes it, and comparing words on both sides gives its exact ends.
- Windows inside a run of a much smaller period would all be selected. Such regions are
  known from the smaller scales, which supply their periods, and are left out.

A task puts many texts end to end, so each step is one numpy operation for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4          # a run is at least so many periods long
SHORTEST = 6         # and at least so many words
TOGETHER = 200_000   # words that a task looks at together; one longer text is taken alone
NEVER = np.uint64(2**64 - 1)


def _ahead(values: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
    """Each value's successor ``by`` places on; ``fill`` beyond the end."""
    out = np.full_like(values, fill)
    out[:max(0, len(values) - by)] = values[by:]
    return out


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def _selected(windows: np.ndarray, scale: int) -> np.ndarray:
    """Positions of the synchronising set; windows marked NEVER take no part."""
    low, span = windows, 1
    while 2 * span <= scale + 1:
        low = np.minimum(low, _ahead(low, span, NEVER))
        span *= 2
    low = np.minimum(low, _ahead(low, scale + 1 - span, NEVER))
    return np.flatnonzero(((low == windows) | (low == _ahead(windows, scale, NEVER))) & (low != NEVER))


def _proposed(at: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """(first, last, period) of selected positions with a successor of equal context one
    period on; positions of the same run are put together."""
    bits = int(contexts.size).bit_length()
    places = np.uint64((1 << bits) - 1)
    ordered = np.sort((contexts[at] & ~places) | at.astype(np.uint64))
    place = (ordered & places).astype(np.int64)
    period = np.diff(place)
    good = (np.diff(ordered >> np.uint64(bits)) == 0) & (period >= scale) & (period < 2 * scale)
    place, period = place[:-1][good], period[good]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(place) > 2 * scale)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(place))[:len(starts)] - 1
    return np.stack([place[starts], place[ends], period[starts]])


def _equal_words(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, block: int
                 ) -> np.ndarray:
    """How many words from ``at``, onwards or backwards, equal the word one period on."""
    count = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    while len(going):
        some = max(1, TOGETHER // block)
        left = []
        for part in (going[k:k + some] for k in range(0, len(going), some)):
            here = (at[part] + step * count[part])[:, None] + step * np.arange(block)
            there = here + period[part][:, None]
            inside = (here >= 0) & (there < len(codes))
            same = inside & (codes[np.where(inside, here, 0)] == codes[np.where(inside, there, 0)])
            through = same.all(axis=1)
            count[part] += np.where(through, block, np.argmin(same, axis=1))
            left.append(part[through])
        going = np.concatenate(left)
    return count


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of at least ``PERIODS`` periods as rows (start, length, period), by start.

    ``codes`` holds the word numbers of texts end to end, each text after a number that
    occurs nowhere else; ``sizes`` are their lengths with it. Time grows with the words
    times the logarithm of the longest text.
    """
    places = np.arange(len(codes))
    windows = _hashed(codes.astype(np.uint64) + np.uint64(1), np.zeros(len(codes), np.uint64))
    found = np.empty((0, 3), np.int64)
    scale = 1
    while (long := sizes > PERIODS * scale).any():
        if not long.all():
            keep = np.repeat(long, sizes)
            codes, places, windows, sizes = codes[keep], places[keep], windows[keep], sizes[long]
        contexts = _hashed(windows, _ahead(windows, scale))
        known = found[(found[:, 2] * PERIODS <= scale) & (found[:, 1] >= scale)]
        start = np.searchsorted(places, known[:, 0])
        here = start < len(places)
        here[here] = places[start[here]] == known[here, 0]
        edges = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edges, start[here], 1)
        np.add.at(edges, start[here] + known[here, 1] - scale + 1, -1)
        first, last, period = _proposed(
            _selected(np.where(np.cumsum(edges[:-1]) > 0, NEVER, windows), scale), contexts, scale)
        start = first - _equal_words(codes, first - 1, period, -1, 2 * scale)
        length = last + _equal_words(codes, last, period, 1, 4 * scale) + period - start
        whole = length >= PERIODS * period
        found = np.concatenate([found, np.stack([places[start[whole]], length[whole],
                                                 period[whole]], axis=1)])
        windows = contexts
        scale *= 2
    return np.unique(found, axis=0)


def _examined(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs (start, length, period), and the text with each run cut down
    to its first period."""
    words = [t.split() for t in texts]  # of bytes: ASCII white space
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    begins = np.cumsum(sizes) - sizes
    plain = np.ones(int(sizes.sum()), bool)
    plain[begins] = False
    codes = np.empty(len(plain), np.int64)
    codes[plain] = pa.array([w for some in words for w in some], pa.binary()) \
                     .dictionary_encode().indices.to_numpy(zero_copy_only=False)
    codes[begins] = len(codes) + np.arange(len(begins))
    runs = find_runs(codes, sizes)
    runs = runs[runs[:, 1] >= SHORTEST]
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] -= begins[owner] + 1
    bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    for k, some in enumerate(words):
        own = runs[bounds[k]:bounds[k + 1]]
        if len(own):
            edges = np.zeros(len(some) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            some = [w for w, inside in zip(some, np.cumsum(edges[:-1]).tolist()) if not inside]
        yield [tuple(r) for r in own.tolist()], b" ".join(some)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all ``runs`` of each text (start, length and period in words, by start
    and period), and the text without their repeats, its words joined by one space.

    A word goes if it lies in any run after that run's first period. Words are separated by
    ASCII white space and compared exactly. A NULL text has no runs and stays NULL; a text
    without words becomes empty. Rows are judged one by one, so repeated rows get equal
    results, and an empty table stays empty. A column named ``runs`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("runs", text.lower())]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row") if columns
                       else F.lit(None).cast("int").alias("row"),
                       F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            while begin < batch.num_rows:
                texts, size, end = [], 0, begin
                while end < batch.num_rows and (not texts or size < 4 * TOGETHER):
                    texts.append(batch["text"][end].as_py() or b"")
                    size += len(texts[-1])
                    end += 1
                runs, kept = zip(*_examined(texts))
                part = batch.slice(begin, end - begin)
                missing = np.asarray(part["text"].is_null())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(runs, pa.list_(RUN)),
                     pa.array(kept, pa.binary(), mask=missing)], ["row", "runs", "text"])
                begin = end

    done = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, "
                                "runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                                "text binary")
    return done.select(*[F.col("text").cast("string").alias(c) if c.lower() == text.lower()
                         else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "runs"],
                       "runs")


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; of equals the first, then that of smallest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and checksums of all runs and
    of the text without repeats."""
    longest, length = F.col("longest"), F.col("longest.length")
    listed = F.array_join(F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (collapse_runs(docs.select("doc_id", "text"))
            .withColumn("longest", longest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-longest["start"]).alias("start"), length.alias("length"),
                    (-longest["period"]).alias("period"),
                    F.floor(1000 * length / -longest["period"]).alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
                     .alias("collapsed_sha256")))
