"""Token counts that follow edits without encoding whole documents again.

A byte-level tokenizer first splits a text into pre-tokens and then encodes each
on its own, so the count of a text is the sum over its pre-tokens. A document
keeps these counts in a segment tree. An edit splits and encodes anew only the
part it touches, up to the next place where old and new split alike, and corrects
the sums on the way to the root.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space of the tokenizer's own splitting. A piece is a word with the white space
# before it: no token reaches from a word into the white space after it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEAF = 64               # pieces to a leaf of the tree
CACHED = 4 << 20        # characters of pieces whose ids a worker remembers


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts piece by piece and remembers the pieces it has met."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.known: dict[str, list[int]] = {}
        self.held = 0

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode those of ``pieces`` that are not known yet, all at once."""
        if self.held > CACHED:
            self.known.clear()
            self.held = 0
        new = list(set(pieces).difference(self.known))
        self.held += sum(map(len, new))
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = coded.ids

    def sizes(self, pieces: list[str]) -> list[int]:
        self.learn(pieces)
        return [len(self.known[p]) for p in pieces]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each worker process, whose memory outlasts a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


class CountedText:
    """A text with a segment tree over the token counts of its pieces.

    A leaf holds the characters and tokens of about ``LEAF`` pieces; each inner node
    holds the sums of two below it. ``encoded`` counts the pieces encoded so far.
    """

    def __init__(self, text: str, coder: Encoder):
        self.coder, self.encoded = coder, 0
        self.leaves = self._leaves(text)
        self._build()

    def _leaves(self, text: str) -> list[tuple[str, int]]:
        pieces = PIECE.findall(text)
        self.encoded += len(pieces)
        sizes = self.coder.sizes(pieces)
        return [("".join(pieces[i:i + LEAF]), sum(sizes[i:i + LEAF]))
                for i in range(0, len(pieces), LEAF)]

    def _build(self) -> None:
        width = 1 << max(0, len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * width), [0] * (2 * width)
        for k, (part, tokens) in enumerate(self.leaves):
            self.chars[width + k], self.tokens[width + k] = len(part), tokens
        for node in range(width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(part for part, _ in self.leaves)

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where that leaf starts."""
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - width, start

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``.

        Places beyond the end count as the end. The leaves that the edit touches are
        encoded anew, with the leaf before and after where a word or white space could
        now run across the edge.
        """
        size = self.chars[1]
        start = min(max(start, 0), size)
        length = min(max(length, 0), size - start)
        if not self.leaves:
            self.leaves = self._leaves(new)
            self._build()
            return
        first, begin = self._leaf_at(min(start, size - 1))
        last, _ = self._leaf_at(min(start + length, size - 1))
        if start == begin and first:
            first -= 1
            begin -= len(self.leaves[first][0])
        while True:
            old = "".join(part for part, _ in self.leaves[first:last + 1])
            text = old[:start - begin] + new + old[start - begin + length:]
            after = self.leaves[last + 1][0] if last + 1 < len(self.leaves) else None
            # Old and new split alike again where a word ends before white space.
            if after is None or text and re.match(rf"[{SPACE}]", after) and not re.search(
                    rf"[{SPACE}]\Z", text):
                break
            last += 1
        fresh = self._leaves(text)
        same_shape = len(fresh) == last + 1 - first
        self.leaves[first:last + 1] = fresh
        if not same_shape:  # the leaves moved: sum the tree again, without encoding
            self._build()
            return
        width = len(self.chars) // 2
        touched = set()
        for k, (part, tokens) in enumerate(fresh, first):
            self.chars[width + k], self.tokens[width + k] = len(part), tokens
            touched.add((width + k) // 2)
        while touched:
            for node in touched - {0}:
                self._sum(node)
            touched = {node // 2 for node in touched} - {0}


def count_edited(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every row of ``docs`` (doc_id, text, edits) before and after its edits.

    ``edits`` is an array of structs (start, length, replacement), applied in order; each
    refers to the text as the one before left it. Returns doc_id, n_tokens, n_tokens_edited,
    n_pieces (encoded for the first count) and n_pieces_edited (encoded for all edits).
    NULL texts count as empty, NULL edits as none, and a NULL replacement as empty.
    Repeated rows are counted alike; other columns are not read. An empty table gives no rows.
    """
    path = vocabulary or vocabulary_file()
    names = ["doc_id", "n_tokens", "n_tokens_edited", "n_pieces", "n_pieces_edited"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"]):
                counted = CountedText(text.as_py() or "", coder)
                before, pieces = counted.total, counted.encoded
                for e in edits.as_py() or []:
                    counted.edit(e["start"] or 0, e["length"] or 0, e["replacement"] or "")
                rows.append((before, counted.total, pieces, counted.encoded - pieces))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]],
                names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "edits").mapInArrow(
        run, ", ".join(f"{n} bigint" for n in names))
