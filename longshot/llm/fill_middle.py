"""Fill-in-the-middle: texts rearranged so that a model learns to infill.

A text is cut twice, into prefix, middle and suffix, and the middle moves to
the end behind marks that say what is what. The texts are never put together
in one place: each is written as pieces keyed by document and place, and Spark
deals the pieces out by document and sorts them by place. Readers then take
them as a stream, to hash them, to write them, or to sort them back into the
first text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.sources.tables import read_table

PREFIX, MIDDLE, SUFFIX = MARKS = ["<P>", "<M>", "<S>"]
PIECE_UNITS = 8192
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

ABOUT = [("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
         ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
PIECES = pa.schema([*ABOUT, ("at", pa.int32()), ("text", pa.string())])
RETURNED = pa.schema([*PIECES, ("part", pa.int32()), ("output_sha256", pa.string())])
DIGESTS = pa.schema([*ABOUT[1:], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
SQL_TYPES = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SQL_TYPES[f.type]}" for f in schema)


def unit_ends(text: str) -> np.ndarray:
    """Where units end, after a leading 0: a unit is a run of the letters A-Z
    and a-z, or one other character."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = np.r_[False, ((points | 32) >= ord("a")) & ((points | 32) <= ord("z")), False]
    return np.flatnonzero(np.r_[True, ~(letter[1:-1] & letter[2:])])


def rearranged(doc_id: int | None, text: str, seed: int) -> tuple[int, str, tuple | None, list[str]]:
    """(number of units, form, (prefix, middle) in characters, output pieces)."""
    ends = unit_ends(text)
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((first % (n + 1), second % (n + 1)))
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    if not text or chance % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        form, spans = "plain", {"": (0, n)}
        marks = [""]
    elif order % 100 < SUFFIX_FIRST_PERCENT:
        form, marks = "spm", [SUFFIX, PREFIX, MIDDLE]
    else:
        form, marks = "psm", [PREFIX, SUFFIX, MIDDLE]
    pieces = []
    for mark in marks:
        a, b = spans[mark]
        cuts = [ends[i] for i in range(a, b, PIECE_UNITS)] + [ends[b]]
        parts = [text[i:j] for i, j in zip(cuts, cuts[1:])] or [""]
        pieces += [mark + parts[0], *parts[1:]]
    lengths = None if form == "plain" else (int(ends[low]), int(ends[high] - ends[low]))
    return n, form, lengths, pieces


def cut_batches(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
            n, form, lengths, pieces = rearranged(doc_id, text or "", seed)
            about = (row, doc_id, n, form, *(lengths or (None, None)))
            out += [(*about, at, piece) for at, piece in enumerate(pieces)]
        yield _batch(out, PIECES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    for batch in batches:
        yield list(zip(*(c.to_pylist() for c in batch.columns)))


def return_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read outputs piece by piece; say which part of the first text each piece
    belongs to, as the marks tell. After a text's last piece comes a row with
    the digest of its output."""
    about, digest, part = None, None, 0
    for rows in _rows(batches):
        out = []
        for *now, at, text in rows:
            if about is None or now[0] != about[0]:
                if about:
                    out.append((*about, 0, "", len(MARKS), digest.hexdigest()))
                about, digest, part = now, hashlib.sha256(), 0
            digest.update(text.encode())
            if now[3] != "plain" and text[:3] in MARKS:  # a mark begins a piece, and no other text holds one
                part, text = MARKS.index(text[:3]), text[3:]
            out.append((*now, at, text, part, None))
        yield _batch(out, RETURNED)
    if about:
        yield _batch([(*about, 0, "", len(MARKS), digest.hexdigest())], RETURNED)


def digest_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of output and restored text, from pieces in their first order."""
    digest = hashlib.sha256()
    for rows in _rows(batches):
        out = []
        for _, *about, at, text, part, output in rows:
            digest.update(text.encode())
            if output:
                out.append((*about, output, digest.hexdigest()))
                digest = hashlib.sha256()
        yield _batch(out, DIGESTS)


def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole output texts."""
    schema, about, parts = pa.schema([*ABOUT[1:], ("text", pa.string())]), None, []
    for rows in _rows(batches):
        out = []
        for *now, at, text in rows:
            if about is not None and now[0] != about[0]:
                out.append((*about[1:], "".join(parts)))
                parts = []
            about = now
            parts.append(text)
        yield _batch(out, schema)
    if about:
        yield _batch([(*about[1:], "".join(parts))], schema)


def output_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts in pieces, dealt out by document and in order.

    Cuts and form depend on the seed and the doc_id alone. Columns: ``row``
    (one number per row of ``docs``), doc_id, n (units of the text), form
    (plain, psm or spm: the order of the parts), prefix_chars and middle_chars
    (null if plain), at and text. A null text counts as empty, and texts that
    are empty or hold a mark stay plain. Repeated rows, also those without a
    doc_id, are texts of their own. Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(lambda b: cut_batches(b, seed), _ddl(PIECES))
    return pieces.repartition("row").sortWithinPartitions("row", "at")


def rearranged_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts as whole rows: the columns of ``output_pieces``
    without row and at."""
    return output_pieces(docs, seed).mapInArrow(join_pieces, _ddl(pa.schema([*ABOUT[1:], ("text", pa.string())])))


def restored_digests(pieces: DataFrame) -> DataFrame:
    """Digests of every output and of the text restored from it.

    The pieces of a text are together already, so sorting them back moves
    nothing between executors.
    """
    back = pieces.mapInArrow(return_pieces, _ddl(RETURNED)).sortWithinPartitions("row", "part", "at")
    return back.mapInArrow(digest_texts, _ddl(DIGESTS))


def run_fill_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of all documents."""
    return restored_digests(output_pieces(read_table(spark, tables_dir, "documents")))
