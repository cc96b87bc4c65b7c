"""Token counts of texts under a SentencePiece BPE vocabulary.

A text is split where no piece can reach across, each distinct part is
encoded once per worker, and parts are merged in batches: all parts lie in
one ragged numpy array and every round applies each part's lowest-rank pair.
Only the number of surviving symbols is needed, so no ids are ever built.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import WordCache, tokenizer_file
from longshot.sources.tables import read_table

SPACE = "▁"
NEVER = np.int64(1) << 40
COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long"


class PairMerger:
    """Counts the tokens of strings by merging ranked pairs of pieces."""

    def __init__(self, pieces: list[str], scores: list[float], usable: list[bool]):
        order = sorted((i for i, ok in enumerate(usable) if ok), key=lambda i: -scores[i])
        rank = {pieces[i]: r for r, i in enumerate(order)}
        self.points = np.array(sorted(ord(p) for p in rank if len(p) == 1), np.int64)
        self.point_symbols = np.array([rank[chr(c)] for c in self.points], np.int64)
        pairs = {}
        for piece, r in rank.items():
            for cut in range(1, len(piece)):
                left, right = rank.get(piece[:cut]), rank.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = r
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        # A pair's occurrences may be merged together when no pair with the
        # new symbol ranks before it; else they are merged one by one.
        self.together = np.ones(len(rank), bool)
        for k, r in zip(self.keys.tolist(), self.merged.tolist()):
            for part in (k >> 32, k & 0xFFFFFFFF):
                if part >= r:
                    self.together[part] = False

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), NEVER)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NEVER)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a character without a piece counts its UTF-8 bytes."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        known = self.points[at] == points
        symbols = np.where(known, self.point_symbols[at], -1)
        size = np.where(known, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        owner = np.repeat(np.arange(len(words)), lengths)
        totals = np.bincount(owner, weights=size, minlength=len(words)).astype(np.int64)

        ranks = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            widths = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(ranks, starts)
            going = np.repeat(lowest < NEVER, widths)
            if not going.all():  # finished words leave the arrays
                symbols, owner, ranks = symbols[going], owner[going], ranks[going]
                widths, lowest = widths[lowest < NEVER], lowest[lowest < NEVER]
                if not len(symbols):
                    break
            due = np.flatnonzero(ranks == np.repeat(lowest, widths))
            # Of overlapping pairs (a a a), every second one counts from the left.
            fresh = np.r_[True, np.diff(due) > 1]
            run = np.maximum.accumulate(np.where(fresh, due, 0))
            due = due[(due - run) % 2 == 0]
            first = np.r_[True, owner[due[1:]] != owner[due[:-1]]]
            due = due[first | self.together[ranks[due]]]

            symbols[due] = ranks[due]
            totals -= np.bincount(owner[due], minlength=len(totals))
            keep = np.ones(len(symbols), bool)
            keep[due + 1] = False
            at = due - np.arange(len(due))  # where the merged symbols lie now
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        return totals


@functools.lru_cache(maxsize=2)
def _counter(model_file: str):
    """The worker's normalizer, splitter and word counts for a vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    if not any(model.is_byte(i) for i in ids):
        raise ValueError(f"{model_file}: a vocabulary with byte pieces is needed")
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
              for i in ids]
    merger = PairMerger(pieces, [model.get_score(i) for i in ids], usable)
    across = any("\n" in p or SPACE in p.lstrip(SPACE) for p, ok in zip(pieces, usable) if ok)
    split = re.compile(r"(?s).+" if across else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
    return model.normalize, split, WordCache(lambda words: merger.count(words).tolist())


def count_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    normalize, split, counts = _counter(model_file)
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        n_tokens = []
        for start in range(0, len(texts), 64):  # bounds the word lists held at once
            parts = [split(normalize(t)) for t in texts[start:start + 64]]
            counts.prepare(w for p in parts for w in p)
            n_tokens += [sum(map(counts.__getitem__, p)) for p in parts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
             pa.array(n_tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: (doc_id, n_bytes, n_tokens).

    A null or empty text has no bytes and no tokens; repeated rows give
    repeated results; other columns are ignored. ``model_file`` must be
    readable on every executor.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: count_batches(batches, model_file), COUNTS_SCHEMA))


def run_document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None,
                              limit: int = 4096) -> DataFrame:
    """Tokens per document, and whether it is longer than a context window."""
    docs = read_table(spark, tables_dir, "documents")
    counted = token_counts(docs, model_file or tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
