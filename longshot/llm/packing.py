"""Mixture-controlled packing of documents into fixed-length sequences.

Every source is a queue. Deficit round-robin serves the queues: each round
adds a source's share of one window to its credit, and the source sends its
next packet of tokens once its credit covers it; what is left carries over to
later rounds. The served packets lie end to end and are cut every ``window``
tokens, so every sequence is full and holds the sources in their target
proportions, whichever partition its documents come from.

With fixed packet sizes, the packets a queue has sent after any number of
rounds follow from its credit alone. So each document finds its places from
its position in its queue and one small table of queues, and nothing but that
table is shared between tasks.

The table holds the largest sources. All others share one more queue, with the
sum of their shares, and are mixed inside it in their own proportions.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack as pack_bytes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longshot.llm.common import WordCache, tokenizer_file, written
from longshot.sources.tables import read_table

# Queues in the table: the largest sources, by tokens, and one that all further
# sources share, which bounds the table whatever the corpus holds.
MAX_QUEUES = 1000
COMPARED = 1 << 20  # pairs of a packet and a queue that are held at once
SPLIT_BYTES = 8 << 20  # of texts that are split into words at a time
KEPT_PARTS = 400_000  # words and marks whose ids a Python worker keeps, at some 40 bytes each
ENCODED_SCHEMA = "doc_id long, source string, chunk int, start_in_chunk long, n_tokens long, tokens binary"
PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, source string")
# Letters that each have one simple lower-case form, then marks. Tokenizers
# keep the two apart.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_WORD = rf"\A(?P<stem>{LETTERS})(?P<marks>[!#$%&*+,./:;?|]*)\z"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: its
    own in Latin-1 if that is printable, else the next one from 256 on."""
    letters, spare = [], iter(range(256, 512))
    for b in range(256):
        printable = 33 <= b <= 126 or 161 <= b <= 255 and b != 173
        letters.append(chr(b if printable else next(spare)))
    return letters


BYTE_LETTERS = _byte_letters()


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_path: str) -> WordCache:
    """Word -> its token ids as little-endian 32-bit bytes.

    Only for byte-level tokenizers that lower-case texts and treat the parts
    between white space separately.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = tokenizer.model
    is_plain = re.compile(LETTERS).fullmatch

    def encode_part(part: str) -> bytes:
        letters = part if part.isascii() else "".join([BYTE_LETTERS[b] for b in part.encode()])
        ids = [token.id for token in model.tokenize(letters)]
        return pack_bytes(f"<{len(ids)}I", *ids)

    def compute(words: list[str]) -> list[bytes]:
        # Words of plain letters that differ in case share the ids of their
        # lower-case form, which is a word itself and has its place among them.
        found, other = [], []
        for word in words:
            if is_plain(word):
                stem = word.lower()
                if stem not in cache:
                    cache[stem] = encode_part(stem)
                found.append(cache[stem])
            else:
                other.append(len(found))
                found.append(b"")
        for i, encoding in zip(other, tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            found[i] = np.array(encoding.ids, "<u4").tobytes()
        return found

    cache = WordCache(compute, limit=20_000)
    return cache


class KnownParts:
    """Token ids of the words and marks seen so far, and of the end of a text.

    They are two Arrow columns, which take a fraction of the memory of Python
    objects and are searched for all words of a batch at once.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.words = _word_ids(tokenizer_path)
        # The end of a text comes first; no part of a text is null.
        self.none = pa.array([None], pa.string()), pa.array([pack_bytes("<I", end_id)], pa.large_binary())
        self.parts, self.ids = self.none

    def places(self, parts: pa.Array) -> np.ndarray:
        """Where the ids of ``parts`` lie; those not seen before are encoded.

        Places hold until the next call, which may start afresh when full.
        """
        found = pc.index_in(parts, value_set=self.parts)
        if len(self.parts) + found.null_count > KEPT_PARTS:
            self.parts, self.ids = self.none
            found = pa.nulls(len(parts), pa.int32())
        places = found.fill_null(0).to_numpy().copy()
        places[places == 0] = len(self.parts) + np.arange(found.null_count)
        new = parts.filter(found.is_null())
        words = new.to_pylist()
        self.words.prepare(words)
        self.parts = pa.concat_arrays([self.parts, new])
        self.ids = pa.concat_arrays([self.ids, pa.array([self.words[w] for w in words], pa.large_binary())])
        return places


@functools.lru_cache(maxsize=1)
def _known_parts(tokenizer_path: str, end_id: int) -> KnownParts:
    return KnownParts(tokenizer_path, end_id)


def encode_texts(texts: pa.Array, known: KnownParts) -> pa.Array:
    """Token ids of each text and its end.

    Plain words differ mostly in case and in closing marks, so their lower-case
    stems and their marks are looked up by themselves, each once.
    """
    for space in "\n\t\r":
        texts = pc.replace_substring(texts, space, " ")
    split = pc.split_pattern(texts, " ")
    words = split.flatten().dictionary_encode()
    plain = pc.extract_regex(words.dictionary, PLAIN_WORD)
    stems = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "stem")), words.dictionary).dictionary_encode()
    marks = pc.fill_null(pc.struct_field(plain, "marks"), "").dictionary_encode()
    places = known.places(pa.concat_arrays([stems.dictionary, marks.dictionary]))

    # Each word is its stem and its marks; an end follows the last word of a text.
    pairs = np.stack([places[stems.indices], places[len(stems.dictionary):][marks.indices]], axis=1)
    ends = 2 * np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)
    order = np.insert(pairs[words.indices].ravel(), ends, 0)
    _, offsets, data = known.ids.take(pa.array(order)).buffers()
    # The ids lie end to end, so a text's reach from the end of the one before to its own.
    bounds = np.frombuffer(offsets, np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), data])


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_path: str,
                   end_id: int) -> Iterator[pa.RecordBatch]:
    """Token ids of each text, and where it stands among its source's tokens
    in this partition."""
    known = _known_parts(tokenizer_path, end_id)
    chunk = TaskContext.get().partitionId()
    sent: dict[str, int] = {}
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SPLIT_BYTES
        firsts = [*np.unique(group, return_index=True)[1].tolist(), len(texts)]
        for first, after in zip(firsts, firsts[1:]):
            rows = batch.slice(first, after - first)
            tokens = encode_texts(texts.slice(first, after - first), known)
            lengths = pc.binary_length(tokens).to_numpy() // 4
            starts = []
            for source, n in zip(rows.column("source").to_pylist(), lengths.tolist()):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("source"), pa.array([chunk] * len(rows), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), tokens.cast(pa.binary())],
                names=[f.split()[0] for f in ENCODED_SCHEMA.split(", ")])
    # The Python worker lives on through later steps, which need the memory.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Queues:
    """Deficit round-robin over queues of known length, in closed form."""

    totals: np.ndarray   # tokens in each queue
    packets: np.ndarray  # tokens a queue sends at once
    rates: np.ndarray    # packets its credit covers per round

    @classmethod
    def of(cls, totals: list[int], weights: list[float], window: int, least_packet: int) -> "Queues":
        share = window * np.array(weights, float) / (sum(weights) or 1)
        packets = np.maximum(np.rint(share), least_packet).astype(np.int64)
        return cls(np.array(totals, np.int64), packets, share / packets)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens each queue has sent after so many rounds (rounds x queues)."""
        covered = np.floor(rounds[:, None] * self.rates).astype(np.int64)
        return np.minimum(covered * self.packets, self.totals)

    def places(self, queue: int, packets: np.ndarray) -> np.ndarray:
        """Position of a queue's packets in the order in which all are served."""
        rate = self.rates[queue]
        rounds = np.maximum(np.floor(packets / rate).astype(np.int64) - 1, 0)
        while (late := np.floor((rounds + 1) * rate) <= packets).any():
            rounds += late  # the first round whose credit covers the packet
        before, after = self.sent(rounds), self.sent(rounds + 1)
        return (before.sum(axis=1) + (after - before)[:, :queue].sum(axis=1)
                + packets * self.packets[queue] - before[:, queue])

    def cut(self, queue: int, start: int, length: int, window: int) -> np.ndarray:
        """(start, length, place) of the pieces of a queue's tokens from ``start`` on."""
        return self.cut_all(queue, np.array([start]), np.array([length]), window)[1:]

    def cut_all(self, queue: int, start: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
        """Pieces of stretches of a queue's tokens: which stretch each is of, its
        start there, its length, and its place (four rows, a column per piece)."""
        size = int(self.packets[queue])
        stretch, k = _counted((start + length - 1) // size - start // size + 1)
        packets = start[stretch] // size + k
        at = np.maximum(packets * size, start[stretch])
        ends = np.minimum((packets + 1) * size, (start + length)[stretch])
        place = self.places(queue, packets) + at - packets * size
        # A packet that crosses the end of a sequence is cut there.
        piece, k = _counted((place + ends - at - 1) // window - place // window + 1)
        low = np.maximum((place[piece] // window + k) * window, place[piece])
        high = np.minimum((place[piece] // window + k + 1) * window, place[piece] + (ends - at)[piece])
        return np.stack([stretch[piece], (at - start[stretch] - place)[piece] + low, high - low, low])


def _counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index as often as its count says, and its repetitions numbered from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def cut_batches(batches: Iterator[pa.RecordBatch], queues: Queues, window: int) -> Iterator[pa.RecordBatch]:
    """Cut parts of documents, which begin at ``start``, where their queue's
    packets and the sequences end."""
    names = [f.split()[0] for f in PIECES_SCHEMA.split(", ")]
    for batch in batches:
        queue, position, n_tokens, first = (batch.column(c).to_numpy() for c in ("queue", "position", "n_tokens", "start"))
        found = []
        for q in np.unique(queue):
            of_queue = np.flatnonzero(queue == q)
            # Each packet is compared with all queues.
            compared = n_tokens[of_queue].sum() // queues.packets[q] * len(queues.totals)
            for rows in np.array_split(of_queue, min(len(of_queue), compared // COMPARED + 1)):
                pieces = queues.cut_all(q, position[rows], n_tokens[rows], window)
                found.append([rows[pieces[0]], *pieces[1:]])
        if not found:
            continue
        parent, start, length, place = np.concatenate(found, axis=1)
        tokens = [memoryview(ids) for ids in batch.column("tokens").to_pylist()]
        crc = [zlib.crc32(tokens[i][4 * s:4 * (s + n)]) for i, s, n in zip(parent.tolist(), start.tolist(), length.tolist())]
        take = pa.array(parent)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(take), pa.array(start + first[parent]), pa.array(length), pa.array(crc, pa.int64()),
             batch.column("doc_tokens").take(take), pa.array(place // window), pa.array(place % window),
             batch.column("source").take(take)], names=names)


def mix_sources(rows: DataFrame, packet: int) -> DataFrame:
    """Give documents of any number of sources their places in one queue.

    ``rows`` has each document's position in its source, and the source's
    tokens (``total``) and weight. Sources send packets at a pace that follows
    their weight, from a moment of their own on, so that small ones don't all
    begin or end together. Returns the parts of documents in these packets,
    with ``position`` in the queue.
    """
    first, last = (F.floor((F.col("position") + n) / packet) for n in (F.lit(0), F.col("n_tokens") - 1))

    def part(k):
        start = F.greatest(k * packet - F.col("position"), F.lit(0))
        length = F.least((k + 1) * packet - F.col("position"), F.col("n_tokens")) - start
        moment = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
        sent = k * packet + moment * F.least(F.lit(packet), F.col("total") - k * packet)
        return F.struct(F.coalesce(F.try_divide(sent, F.col("weight")), F.lit(float("inf"))).alias("time"),
                        k.alias("packet"), start.alias("start"), length.alias("n_tokens"),
                        F.substr("tokens", (4 * start + 1).cast("int"), (4 * length).cast("int")).alias("tokens"))

    parts = rows.select("doc_id", "source", "queue", "position", F.col("n_tokens").alias("doc_tokens"),
                        F.explode(F.transform(F.sequence(first, last), part)).alias("p"))
    # Rows are numbered in order, with their partition in the upper bits.
    ordered = written(parts.orderBy("p.time", "source", "p.packet", F.col("position") + F.col("p.start"))
                      .select("doc_id", "source", "queue", "doc_tokens", "p.start", "p.n_tokens", "p.tokens",
                              F.monotonically_increasing_id().alias("row")), "ordered").withColumn(
        "range", F.shiftright("row", 33))
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ordered.groupBy("queue", "range").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "range", before(Window.partitionBy("queue").orderBy("range")).alias("base"))
    return (ordered.withColumn("inside", before(Window.partitionBy("range").orderBy("row"))).join(ranges, "range")
            .withColumn("position", F.col("base") + F.col("inside")))


def pack(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
         weights: dict[str, float] | None = None, least_packet: int = 64) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    Returns a row per piece: its document, its start and length there, the
    CRC-32 of its ids, the document's tokens (each text is followed by
    ``end_id``), and the sequence and offset where it lies. Every token lies
    in exactly one piece, and only the last sequence may be shorter than
    ``window``. ``weights`` gives sources their share of each window; without
    it, shares follow the sources' tokens, so that no source runs dry early.
    Sources without a weight get the smallest one given. A weight must be above
    zero, as every document is packed.

    A null or empty text is its end token alone; a null source is a source of
    its own; repeated rows are packed each; other columns are ignored.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError(f"weights of sources must be above zero and finite: {weights}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    encoded = written(texts.mapInArrow(lambda b: encode_batches(b, tokenizer_path, end_id), ENCODED_SCHEMA),
                      "encoded")
    chunks = encoded.groupBy("source", "chunk").agg(F.sum("n_tokens").alias("tokens"))
    largest = [tuple(r) for r in chunks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
               .orderBy(F.desc("tokens"), "source").limit(MAX_QUEUES - 1).collect()]
    numbers = {source: i for i, (source, _) in enumerate(largest)}
    queue_of = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in numbers.items() for x in kv]),
                                       F.col("source")), F.lit(len(numbers))) if numbers else F.lit(0)
    chunks = chunks.withColumn("queue", queue_of)
    rest = chunks.filter(F.col("queue") == len(numbers)).agg(F.sum("tokens")).first()[0] or 0
    totals = [n for _, n in largest] + [rest]
    low = min(weights.values()) if weights else None
    shares = [weights.get(s, low) for s, _ in largest] if weights else totals[:-1]
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    small = None
    if rest:
        small = chunks.filter(F.col("queue") == len(numbers)).groupBy("source").agg(F.sum("tokens").alias("total"))
        if weights:
            given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()],
                                                      "source string, weight double")
            small = small.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(float(low))))
        else:
            small = small.withColumn("weight", F.col("total").cast("double"))
        small = written(small, "small")
    shares = [*shares, small.agg(F.sum("weight")).first()[0] if rest else 0]
    queues = Queues.of(totals, shares, window, least_packet)

    # Written first, so that Spark knows its size and need not move the tokens
    # to join it where it is small.
    bases = written(chunks.select("source", "chunk", "queue", "base"), "bases")
    placed = encoded.join(bases, ["source", "chunk"]).withColumn("position", F.col("base") + F.col("start_in_chunk"))
    columns = ["doc_id", "source", "queue", "position", "start", "n_tokens", "doc_tokens", "tokens"]
    parts = placed.withColumn("start", F.lit(0).cast("long")).withColumn("doc_tokens", F.col("n_tokens")).select(*columns)
    if rest:
        mixed = mix_sources(placed.filter(F.col("queue") == len(numbers)).join(small, "source"), least_packet)
        parts = parts.filter(F.col("queue") < len(numbers)).unionByName(mixed.select(*columns))
    return parts.mapInArrow(lambda b: cut_batches(b, queues, window), PIECES_SCHEMA)


def run_pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, tables_dir, "documents"),
                tokenizer_path or tokenizer_file("word_bpe_49k.json"))
