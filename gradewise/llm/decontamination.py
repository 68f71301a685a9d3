"""Finding benchmark items inside training documents, edited copies included.

Every run of a few words of a test item is a seed, however many items share it. A
document that shares a seed is aligned with the item around that place (Smith and
Waterman's local alignment, over words), so copies with words changed, added or left
out still score high, while a shared phrase scores low. Places that lack too many of
an item's words to reach the least score are passed over without aligning them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

SEED_WORDS = 4
MIN_SCORE = 0.5         # of the score of an exact copy
BLOCK_BYTES = 8 << 20   # of test items that are sent to the executors at a time
_PAIRS = 256            # alignments done at once
_PLACES = 1 << 20       # places of seeds looked at together, which bounds memory
_MATCH, _MISS, _GAP = 2, -1, -1
# Scripts without spaces between words (Thai to Khmer, kana, Chinese): each sign is a word.
_SIGN = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_SIGN}]|[^\W{_SIGN}]+")


class TestItems:
    """A block of test items with their seeds, small enough to send to every task."""

    __test__ = False  # not a test case

    def __init__(self, items: list[tuple[int, str]]):
        texts = sorted([(i, _WORD.findall((text or "").lower())) for i, text in items],
                       key=lambda t: len(t[1]))
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for _, ws in texts for w in ws}))}
        self.short: dict[int, dict[int, list[int]]] = {}    # items by number of words and by key
        for i, words in texts:
            if 0 < len(words) < SEED_WORDS:
                key = self.keys(np.array([self.vocabulary[w] for w in words]), len(words))[0]
                self.short.setdefault(len(words), {}).setdefault(int(key), []).append(i)
        texts = [(i, words) for i, words in texts if len(words) >= SEED_WORDS]
        self.ids = [i for i, _ in texts]
        self.words = [np.array([self.vocabulary[w] for w in ws]) for _, ws in texts]
        self.length = np.array([len(words) for words in self.words], np.int64)
        runs = self.length - SEED_WORDS + 1
        keys = np.concatenate([np.zeros(0, np.uint64), *map(self.keys, self.words)])
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(runs)), runs)[order].astype(np.int32)
        self.at = (np.arange(len(keys)) - np.repeat(np.cumsum(runs) - runs, runs))[order].astype(np.int32)
        self.seeds, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))  # places of seed k: first[k] to first[k + 1]

    def keys(self, words: np.ndarray, run: int = SEED_WORDS) -> np.ndarray:
        """A number for each run of so many words."""
        key = np.zeros(max(0, len(words) - run + 1), np.uint64)
        for k in range(run):
            key = key * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(key)].astype(np.uint64)
        return key

    def find(self, text: str | None) -> dict[int, float]:
        """Scores (0 to 1) of the items that a text holds a copy of."""
        best: dict[int, float] = {}
        for item, score in self.copies(text):
            best[item] = max(best.get(item, 0.0), score)
        return best

    def copies(self, text: str | None) -> Iterator[tuple[int, float]]:
        """Item and score of every place of a text that holds a copy, as they are found."""
        found = _WORD.findall((text or "").lower())
        words = np.fromiter(map(self.vocabulary.get, found, repeat(-1)), np.int64, len(found))
        for run, items in self.short.items():
            if run > 1 or len(words) == 1:
                for key in np.intersect1d(self.keys(words, run), np.array(list(items), np.uint64)).tolist():
                    yield from ((i, 1.0) for i in items[key])
        item, at = self._windows(words)
        if not len(item):
            return
        places = np.sort(words * (len(words) + 1) + np.arange(len(words)))
        for first in range(0, len(item), _PAIRS):
            some = slice(first, first + _PAIRS)
            able = self._limit(places, len(words), item[some], at[some]) >= MIN_SCORE
            windows = list(zip(item[some][able].tolist(), at[some][able].tolist()))
            for (k, _), score in zip(windows, self._align(words, windows) if windows else ()):
                if score >= MIN_SCORE:
                    yield self.ids[k], float(score)

    def _windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every item that shares a seed with a text, and where in the text it would start."""
        nothing = np.zeros(0, np.int64)
        if len(words) < SEED_WORDS or not len(self.seeds):
            return nothing, nothing
        starts = np.flatnonzero(np.convolve(words >= 0, np.ones(SEED_WORDS, int), "valid") == SEED_WORDS)
        keys = self.keys(words)[starts]
        seed = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        starts, seed = starts[self.seeds[seed] == keys], seed[self.seeds[seed] == keys]
        count = self.first[seed + 1] - self.first[seed]
        slots, wide = [nothing], len(words) + 4
        for some in np.split(np.arange(len(seed)), np.flatnonzero(np.diff(np.cumsum(count) // _PLACES)) + 1):
            n = count[some]
            place = np.repeat(self.first[seed[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[place].astype(np.int64)
            slot = (np.repeat(starts[some], n) - self.at[place]) // (self.length[item] // 2 + 1)
            slots.append(np.unique(item * wide + slot + 2))
        item, slot = np.divmod(np.unique(np.concatenate(slots)), wide)
        return item, (slot - 2) * (self.length[item] // 2 + 1)

    def _limit(self, places: np.ndarray, size: int, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Scores that no alignment of items with parts of a text can exceed.

        A word of the item that the part lacks costs a miss or a gap, wherever the others
        match. ``places`` holds the words of the text with their places, sorted.
        """
        length = self.length[item]
        rows = np.full((len(item), length.max()), -2)
        for row, k in enumerate(item.tolist()):
            rows[row, :length[row]] = self.words[k]
        start = at - length // 2
        end = np.clip(start + 5 * length // 2 + 3, 0, size)
        base = rows * (size + 1)
        near = np.searchsorted(places, base + np.clip(start, 0, size)[:, None])
        held = (places[np.minimum(near, size - 1)] < base + end[:, None]) & (near < size) & (rows >= 0)
        total = np.cumsum(np.where(held, _MATCH, max(_MISS, _GAP)), axis=1)
        lowest = np.minimum.accumulate(np.pad(total, ((0, 0), (1, 0)))[:, :-1], axis=1)
        return (total - lowest).max(axis=1, initial=0) / (_MATCH * length)

    def _align(self, words: np.ndarray, windows: list[tuple[int, int]]) -> np.ndarray:
        """Local alignment scores of items with parts of a text, as shares of a full match.

        A part starts half an item before the place that the seed points to, and is
        two and a half items long.
        """
        length = np.array([len(self.words[k]) for k, _ in windows])
        items = np.full((len(windows), length.max()), -2)
        for row, (k, _) in enumerate(windows):
            items[row, :length[row]] = self.words[k]
        start = np.array([at for _, at in windows]) - length // 2
        across = np.arange(5 * length.max() // 2 + 3)
        at = start[:, None] + across
        inside = (at >= 0) & (at < len(words)) & (across < 5 * length[:, None] // 2 + 3)
        part = np.where(inside, words[np.clip(at, 0, len(words) - 1)], -1)
        above = np.zeros((len(windows), part.shape[1] + 1), np.int64)
        ramp = -_GAP * np.arange(part.shape[1])
        best = np.zeros(len(windows), np.int64)
        for column in range(items.shape[1]):
            step = np.where(part == items[:, column, None], _MATCH, _MISS)
            row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] + _GAP), 0)
            above[:, 1:] = np.maximum.accumulate(row + ramp, axis=1) - ramp
            best = np.maximum(best, above.max(axis=1))
        return best / (_MATCH * length)


def item_blocks(benchmark: DataFrame) -> Iterator[TestItems]:
    """The test items (item_id, text), in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield TestItems(block)
            block, size = [], 0
    yield TestItems(block)


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and score of every document and test item that it holds a copy of.

    Every document is read whole, once for each block of test items. NULL and empty
    texts match nothing. Items of under ``SEED_WORDS`` words are found where they stand
    unchanged; a single word is no passage, so it is found only in a text that consists of
    it. Repeated documents are each reported. Other columns are not read.
    """
    def search(items: TestItems):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(d.as_py(), i, s) for d, text in zip(batch["doc_id"], batch["text"])
                        for i, s in sorted(items.find(text.as_py()).items(), key=str)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t)
                     for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "score"])
        return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, item_id bigint, score double")

    found = None
    for items in item_blocks(benchmark):
        found = search(items) if found is None else found.union(search(items))
    return found


def drop_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item, with the columns of ``docs``.

    Rows are judged one by one: those with a NULL or empty text stay, and so do repeated
    rows. Without test items everything stays.
    """
    def clean(docs: DataFrame, items: TestItems) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not any(items.copies(t.as_py())) for t in batch["text"]],
                                            pa.bool_()))
        return docs.mapInArrow(run, docs.schema)

    for items in item_blocks(benchmark):
        docs = clean(docs, items)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited."""
    return find_copies(read_table(spark, data_dir, "documents"),
                       read_table(spark, data_dir, "benchmark"))
