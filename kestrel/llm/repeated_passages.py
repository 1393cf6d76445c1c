"""Removal of passages that an earlier document already has, by suffix arrays.

A byte is removed if a string of ``length`` bytes around it also starts in a document with a
smaller id. Suffixes of the whole corpus do not fit one machine, so texts are first cut into
overlapping excerpts by their own content: every string of ``length`` bytes has an anchor, its
short substring with the smallest hash, and equal strings have equal anchors. Only excerpts whose
anchor occurs in several documents can hold a repeat. Of equal excerpts the first document's stands
for all. These are gathered by anchor, and each task builds the suffix array of its excerpts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_text import BLOCK, documents_of, mixed, range_hashes, rolling_hashes
from kestrel.llm.components import stored
from kestrel.sources.tables import read_table

#: Bytes of an anchor, and of the pieces that tell whether it is preferred.
ANCHOR = 20
PIECE = 4
#: Bytes of text whose excerpts are sorted together.
SHARE = 2 << 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def excerpts(data: np.ndarray, offsets: np.ndarray, length: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor, hash, text, start and number of the strings of ``length`` bytes that share an anchor.

    Strings in a row with one anchor form one excerpt; starts count from the start of the text.
    Substrings whose smallest piece is in their middle are preferred as anchors. As two of these are
    never close together, there are fewer excerpts than with the smallest hash alone.
    """
    low = np.uint64(2 * BLOCK - 1)
    size = min(ANCHOR, length)
    pieces = size - PIECE + 1
    for at in range(0, len(data) - length + 1, BLOCK - length):
        part = data[at:at + BLOCK]
        if len(part) < length:
            break
        hashes = mixed(rolling_hashes(part, size))
        piece = mixed(rolling_hashes(part, PIECE))
        other = piece[pieces // 2:][:len(hashes)] != _smallest(piece, pieces)
        rank = hashes >> np.uint64(1) | other.astype(np.uint64) << np.uint64(63)
        smallest = _smallest(rank & ~low | np.arange(len(rank), dtype=np.uint64), length - size + 1)
        anchor = (smallest[:BLOCK - length] & low).astype(np.int64)
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        borders = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(new))] - at
        new[borders] = True
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(new)) + at
        text = np.searchsorted(offsets, first + at, "right") - 1
        end = np.minimum(end, offsets[text + 1] - length + 1)
        real = end > first + at
        first, end, text = first[real], end[real], text[real]
        # 48 bits tell anchors apart well enough, and anchors are most of what is shuffled.
        yield (hashes[anchor[first]] & ~np.uint64(0xFFFF), range_hashes(part, first, end - at + length - 1),
               text, first + at - offsets[text], end - first - at)


def suffix_array(codes: np.ndarray, words: np.ndarray, length: int, first: np.ndarray,
                 last: np.ndarray) -> np.ndarray:
    """Positions of ``codes`` in the order of the text from there on, as far as ``length`` codes.

    Positions from each ``first`` to its ``last`` are wanted; a few more may be in the result.

    Stage one sorts only the suffixes that are smaller than the one a position later. Stage two
    puts in the others: scanning the buckets of equal first codes in rising order, the suffix
    before each one found goes to the next free place of its own bucket. ``words`` holds eight
    codes from each position on; the last code must be the smallest, 0.
    """
    count = len(codes)
    change = np.flatnonzero(codes[1:] != codes[:-1])
    following = np.searchsorted(change, np.arange(count - 1))
    later = codes[np.append(change + 1, count - 1)[following]]
    direct = np.append(codes[:-1] < later, True)
    at = np.flatnonzero(direct)
    # A suffix is put in by way of the next one that is sorted directly; nothing after is needed.
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, at[np.searchsorted(at, last)] + 1, -1)
    wanted = np.cumsum(edges[:-1]) > 0
    at = at[wanted[at]]
    at = at[np.lexsort([words[at + o] for o in range(0, length, 8)][::-1])]
    sorted_first = np.searchsorted(codes[at], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def scan(found: np.ndarray) -> None:
        result.append(found)
        before = found[found > 0] - 1
        before = before[wanted[before] & ~direct[before]]
        before = before[np.argsort(codes[before], kind="stable")]
        borders = np.searchsorted(codes[before], np.arange(257))
        for code in np.flatnonzero(np.diff(borders)):
            waiting[code].append(before[borders[code]:borders[code + 1]])

    for code in range(256):
        for found in waiting[code]:  # grows while it is scanned, by runs of one code
            scan(found)
        scan(at[sorted_first[code]:sorted_first[code + 1]])
    return np.concatenate(result)


def first_owners(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of ``length`` bytes in each text, the smallest owner of a text that has it."""
    joined = b"\xff".join(texts) + b"\xff"  # a byte that no UTF-8 text holds
    codes = np.frombuffer(joined, np.uint8) + np.uint8(1)
    padded = np.concatenate([codes, np.zeros(length + 8, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(words)]
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    order = suffix_array(codes, words, length, ends - sizes, ends - length - 1)
    # Neighbours whose common prefix has the full length hold the same string.
    same = np.ones(len(order) - 1, bool)
    for o in [*range(0, length - 8, 8), length - 8]:
        ahead = words[order + o]
        same &= ahead[1:] == ahead[:-1]
    owner = np.repeat(owners, sizes)[order]
    group = np.flatnonzero(np.concatenate([[True], ~same]))
    smallest = np.empty(len(codes), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(order))))
    return [smallest[end - size:end - length] for end, size in zip(ends, sizes)]


def _runs(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that spans cover; touching spans are one run."""
    order = np.argsort(start)
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]]))
    return start[new], stop[np.append(new[1:] - 1, len(stop) - 1)]


def repeated_spans(texts: DataFrame, length: int, left_out: DataFrame) -> DataFrame:
    """Where documents repeat earlier ones: ``id``, ``start`` and ``stop``, in bytes.

    ``texts`` has ``id`` and ``text``; ``length`` is 8 at least. Spans can overlap. Ids in ``left_out`` take no part, nor do
    texts without an id.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (batch.filter(pc.is_valid(batch.column(0))) for batch in batches)
        for batch, data, offsets in documents_of(named):
            ids = batch.column(0).to_numpy()
            for key, digest, text, start, count in excerpts(data, offsets, length):
                # In this order the zero bytes of neighbouring columns compress together.
                yield pa.record_batch([pa.array(ids[text]), pa.array(key.view(np.int64)),
                                       pa.array(digest.view(np.int64)), pa.array(start * length + count)],
                                      names=["id", "key", "digest", "place"])

    def borders(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, count = np.divmod(place, length)
        return start, start + count + length - 1

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The excerpts to sort, with their places; without an excerpt, runs known to be repeats."""
        for batch in batches:
            for row in range(batch.num_rows):
                known, unsure = batch.column(2)[row].values, batch.column(3)[row].values
                if known is None:
                    continue
                text, owner = batch.column(1)[row].as_py().encode(), batch.column(0)[row].as_py()
                place, group = np.divmod(unsure.to_numpy(), tasks)
                places: dict[tuple[int, bytes], list[int]] = {}
                for t, a, b in zip(group.tolist(), *(x.tolist() for x in borders(place))):
                    places.setdefault((t, text[a:b]), []).append(a)
                task, cut = [t for t, _ in places], [e for _, e in places]
                starts, stops = list(places.values()), [None] * len(places)
                if len(known):
                    runs = _runs(*borders(known.to_numpy()))
                    task.append(owner % tasks)
                    cut.append(None)
                    starts.append(runs[0])
                    stops.append(runs[1])
                lists = pa.list_(pa.int64())
                yield pa.record_batch([pa.array(task, pa.int64()), pa.array([owner] * len(task), pa.int64()),
                                       pa.array(cut, pa.binary()), pa.array(starts, lists), pa.array(stops, lists)],
                                      names=["task", "id", "excerpt", "starts", "stops"])

    def owned(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        known = table.filter(pc.is_null(table["excerpt"]))
        result = [pa.table({"id": known["id"].take(pc.list_parent_indices(known["starts"])),
                            "start": pc.list_flatten(known["starts"]), "stop": pc.list_flatten(known["stops"])})]
        table = table.filter(pc.is_valid(table["excerpt"]))
        if table.num_rows:
            ids = table["id"].to_numpy()
            # One entry for each string, and one that ends each excerpt.
            earlier = [np.append(smallest < own, False) for smallest, own in zip(
                first_owners(table["excerpt"].to_pylist(), ids, length), ids)]
            first = np.cumsum([0, *map(len, earlier)])
            edges = np.flatnonzero(np.diff(np.concatenate(earlier), prepend=False))
            begin, end = edges[::2], edges[1::2]
            row = np.searchsorted(first, begin, "right") - 1
            places = table["starts"].take(pa.array(row))
            span = pc.list_parent_indices(places).to_numpy()
            start = pc.list_flatten(places).to_numpy() + (begin - first[row])[span]
            result.append(pa.table({"id": ids[row][span], "start": start,
                                    "stop": start + (end - begin + length - 1)[span]}))
        return pa.concat_tables(result)

    if length < 8:
        raise ValueError("repeats need at least 8 bytes")
    tasks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE + 1
    task = F.pmod(F.shiftright("key", 16), F.lit(tasks))
    # One sort by anchor, excerpt and id serves both windows.
    anchor = Window.partitionBy("key").orderBy("digest", "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (texts.join(left_out, "id", "left_anti").select("id", "text")
              .mapInArrow(anchored, "id long, key long, digest long, place long")
              .withColumn("several", F.min("id").over(anchor) < F.max("id").over(anchor))
              .withColumn("differ", F.min("digest").over(anchor) < F.max("digest").over(anchor))
              .where("several")
              .withColumn("known", F.rank().over(Window.partitionBy("key", "digest").orderBy("id")) > 1)
              # The first of excerpts that are all equal repeats nothing.
              .where("known or differ")
              .groupBy("id").agg(F.collect_list(F.when(F.col("known"), F.col("place"))).alias("known"),
                                 F.collect_list(F.when(~F.col("known"), F.col("place") * tasks + task)).alias("unsure")))
    # A left join, as the one that trims the texts, so that both use one shuffle of the texts.
    return (texts.join(shared, "id", "left").select("id", "text", "known", "unsure")
            .mapInArrow(cut_out, "task long, id long, excerpt binary, starts array<long>, stops array<long>")
            .groupBy("task").applyInArrow(owned, "id long, start long, stop long"))


def _kept(text: bytes, spans: pa.StructArray | None) -> tuple[bytes, int]:
    """A text without its spans, and how many runs of bytes were removed."""
    if spans is None or not len(spans):
        return text, 0
    starts, stops = _runs(*(spans.field(c).to_numpy() for c in ("start", "stop")))
    pieces = [text[a:b] for a, b in zip([0, *stops.tolist()], [*starts.tolist(), len(text)])]
    return b"".join(pieces), len(starts)


def without_repeats(documents: DataFrame, length: int = 50, digests: bool = False,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that documents with smaller ids have too.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the text that is left; a character that a removed run cuts goes with it.
    With ``digests``, ``kept_sha256``, of exactly the bytes left, stands in for ``kept``. Strings
    are judged on the input as it is, repeats within a document do not count, and a NULL text is
    empty. Ids are longs that name one text each; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Of equal texts only the first takes part; the others are repeats from end to end.
    digests_of = texts.select("id", F.octet_length("text").cast("long").alias("stop"),
                              F.sha2(F.col("text").cast("binary"), 256).alias("digest")).where(F.col("stop") >= length)
    first = digests_of.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = stored(digests_of.join(first.where("copies > 1"), "digest").where("id > first")
                    .select("id", F.lit(0).cast("long").alias("start"), "stop"), "copies")
    spans = repeated_spans(texts, length, copies.select("id")).union(copies).groupBy("id").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))

    def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, left, runs, kept = [], [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text = text.as_py().encode()
                rest, count = _kept(text, found.values)
                sizes.append(len(text))
                left.append(len(text) - len(rest))
                runs.append(count)
                kept.append(hashlib.sha256(rest).hexdigest() if digests
                            else rest.decode(errors="ignore"))
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, left, runs)),
                                   pa.array(kept, pa.string())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(trimmed, "id long, n_bytes long, n_removed long, n_spans long, kept string")
            .withColumnsRenamed({"id": id_col, "kept": "kept_sha256" if digests else "kept"}))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once 50-byte strings of earlier documents are removed."""
    return without_repeats(read_table(spark, data_dir, "documents"), digests=True)
