"""Documents whose sets of word shingles are similar, found by parity sketches.

A document's sketch is a long row of bits, cut into words. Every shingle of the document flips one
bit, so the number of words in which two sketches differ is never larger than the number of
shingles that only one of the documents has. Documents similar enough can differ in a known number
d of shingles at most. So, of the words of either sketch, put in an order that holds for all
documents, one of the first d + 1 is the same in both: these words are the join keys. A sketch has
only a few more words than that, so each word covers several shingles and documents that merely share
some passages seldom agree in one. The order puts words with rare shingles first. Sketch lengths
belong to bands of set sizes; a document joins each band in which a partner can be.

Groups that share keys are then compared exactly, by the sizes of their sets' intersections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_text import documents_of, mixed, words
from kestrel.llm.components import (
    block_pairs,
    connected_components,
    local_components,
    probably_in,
    stored,
)
from kestrel.sources.tables import read_table

#: Buckets in which the documents' shingles are counted to tell rare ones from frequent ones.
FREQUENCY_BITS = 18
#: Documents of a candidate group that are compared in one block.
BLOCK_ROWS = 1000
#: Bytes of their shingle sets, of eight bytes a shingle.
BLOCK_BYTES = 8 << 20
_PLACES = np.array([0x9DDFEA08EB382D69, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93], np.uint64)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; of the whole text if it is shorter."""
    run = min(width, len(hashes))
    if not run:
        return hashes
    count = len(hashes) - run + 1
    total = np.full(count, run, np.uint64)
    for i in range(run):
        total += hashes[i:i + count] * _PLACES[i]
    total = np.sort(mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def join_keys(shingles: np.ndarray, percent: int, frequency: np.ndarray) -> np.ndarray:
    """The sketch words by which a document can meet every partner."""
    size = len(shingles)
    differ = (100 - percent) * size // percent
    keys = []
    band, least = 0, 1
    while least <= size:
        most = 3 * least // 2  # the band's sizes are those from least to most
        if size * percent <= 100 * most:
            keys += _band_keys(shingles, band, _sketch_words(most, percent), differ, frequency)
        band, least = band + 1, most + 1
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _sketch_words(most: int, percent: int) -> int:
    """Words of the sketches of a band: enough that more are filled than partners can differ in."""
    return max(16, 7 * (100 - percent) * most // (5 * percent) + 12)


def _band_keys(shingles: np.ndarray, band: int, length: int, differ: int, frequency: np.ndarray) -> list[np.ndarray]:
    place = mixed(shingles, band + 1)
    word = (place >> np.uint64(32)) % np.uint64(length)
    order = np.argsort(word)
    word = word[order]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    # A word is held as the exclusive or of a random value for each of its set bits.
    value = mixed(np.bitwise_xor.reduceat(mixed(place & np.uint64(0xFFFFFFFF))[order], first)
                  + word[first] * _PLACES[0], band + 1)
    rare = np.minimum.reduceat(frequency[shingles >> np.uint64(64 - FREQUENCY_BITS)][order], first)
    keys = [value[np.lexsort((value, rare))[:differ + 1]]]
    if len(value) <= differ:  # too few words to tell partners by; such documents all meet
        keys.append(mixed(np.array([band], np.uint64), 77))
    return keys


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """Per document its set's size and digest; per bucket and task how many shingles fell in it."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_shingles", "set_a", "set_b", "bucket", "seen"]
        seen = np.zeros(2**FREQUENCY_BITS, np.int64)
        for batch, data, offsets in documents_of(batches):
            hashes, ends = words(data, offsets)
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i in range(batch.num_rows):
                found = shingle_set(hashes[ends[i]:ends[i + 1]], width)
                rows[:, i] = (len(found), found.sum(dtype=np.uint64).view(np.int64),
                              mixed(found, 5).sum(dtype=np.uint64).view(np.int64))
                np.add.at(seen, found >> np.uint64(64 - FREQUENCY_BITS), 1)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.record_batch([batch.column(0), *map(pa.array, rows), none, none], names=names)
        filled = np.flatnonzero(seen)
        none = pa.nulls(len(filled), pa.int64())
        yield pa.record_batch([none] * 4 + [pa.array(filled), pa.array(seen[filled])], names=names)

    return documents.mapInArrow(
        signed, "id long, n_shingles long, set_a long, set_b long, bucket long, seen long")


def _candidates(documents: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links between digests of sets that share a join key, each to the smallest of its group."""
    shared = documents.sparkSession.sparkContext.broadcast(frequency)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[np.uint64] = set()
        for _, data, offsets in documents_of(batches, size=1 << 20):
            hashes, ends = words(data, offsets)
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for start, end in zip(ends[:-1], ends[1:]):
                found = shingle_set(hashes[start:end], width)
                node = found.sum(dtype=np.uint64)
                if len(found) and node not in done:  # copies have the same keys
                    done.add(node)
                    keys.append(join_keys(found, percent, shared.value))
                    nodes.append(np.full(len(keys[-1]), node))
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (keys, nodes)],
                                  names=["key", "node"])

    # Dealt by key once, for the groups and for the join with them. Both want this filter, so both share it.
    keys = (documents.mapInArrow(keyed, "key long, node long")
            .where("key IS NOT NULL AND node IS NOT NULL").repartition("key"))
    group = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most"))
    shared_keys = group.where("b < most").select("key", "b")
    return (keys.join(shared_keys, "key").where("node <> b")
            .select(F.col("node").alias("a"), "b").distinct())


def _verified(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of a candidate group whose sets really are similar enough.

    ``members`` has ``id``, ``n_shingles`` and ``candidate``. Large groups are compared block by block,
    and each block returns as few links as connect what it found. Blocks are dealt out before the texts
    are fetched, so that sets are moved once. Texts that are in no candidate group mostly stay where they are.
    """

    def as_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in documents_of(batches):
            hashes, ends = words(data, offsets)
            sets = [shingle_set(hashes[a:b], width).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([batch.column(0), *batch.columns[2:], pa.array(sets, pa.binary())],
                                  names=["id", *group, "shingles"])

    def compared(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = count[column] > 1
        renumbered = np.cumsum(count > 1) - 1
        row, column = row[common], renumbered[column[common]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [start, start + 4096]))
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[part], column[part] - start] = 1
            both += held @ held.T
        either = sizes[:, None] + sizes - both
        left, right = np.nonzero(np.triu(100 * both.astype(np.int64) >= percent * either.astype(np.int64), 1))
        root = local_components(len(sets), left, right)
        tied = np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    group = ["candidate", "low", "high"]
    dealt = block_pairs(members, ["candidate"], BLOCK_ROWS, 8 * F.col("n_shingles"), BLOCK_BYTES)
    sets = (texts.where(probably_in(members.select("id"), "id")).join(dealt, "id").select("id", "text", *group)
            .mapInArrow(as_set, "id long, candidate long, low long, high long, shingles binary"))
    return sets.groupBy(group).applyInArrow(compared, "a long, b long")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by similar sets of ``width``-word shingles.

    Two documents are linked when their sets' intersection has at least ``percent`` hundredths of
    the size of their union. Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id that links reach. A text with fewer words counts as one
    shingle; an empty or NULL text has none and is linked with nothing. Ids are longs that name
    one text each; repeated rows give repeated results. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stored(_signatures(texts, width), "signatures")
    frequency = np.zeros(2**FREQUENCY_BITS, np.int64)
    counts = signed.where("bucket is not null").groupBy("bucket").agg(F.sum("seen")).toArrow()
    frequency[counts.column(0).to_numpy()] = counts.column(1).to_numpy()

    signed = signed.where("bucket is null").drop("bucket", "seen")
    which = ["n_shingles", "set_a", "set_b"]
    distinct = signed.where("n_shingles > 0").groupBy(which).agg(F.min("id").alias("id"))
    near = connected_components(_candidates(texts, frequency, width, percent))
    members = stored(distinct.join(near, F.col("set_a") == F.col("node"))
                     .select("id", "n_shingles", F.col("component").alias("candidate")), "members")
    links = _verified(texts, members, width, percent)
    found = connected_components(links)
    groups = (distinct.join(found, F.col("id") == F.col("node"), "left")
              .select(*which, F.coalesce("component", "id").alias("component")))
    return (signed.join(groups, which, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 % in common."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
