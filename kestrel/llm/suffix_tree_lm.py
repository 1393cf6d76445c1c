"""Text scores from a probabilistic suffix tree over words.

The tree's states are contexts: the last one, two or three words. A context is kept if the words
that follow it differ enough from what its shorter suffix predicts, measured by the divergence of
the two distributions times the number of occurrences. A word is scored by the longest kept context
before it; what that context has not often seen is left to the next shorter one, down to smoothed
word counts.

A context with its follower needs a fixed number of occurrences, so the tree grows with the corpus.
It is a table, keyed by the hash of the words: texts are scored in groups, and each group gets the
part of the tree that its own words ask for. Sieves of bounded size only spare work: they leave out
runs of words that are surely too rare, or surely not in the tree, before these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_text import documents_of, mixed, words
from kestrel.llm.components import stored
from kestrel.session import new_work_dir
from kestrel.sources.tables import read_table

#: Words in the longest context.
DEPTH = 3
#: Times that a context with its follower must occur in the training texts.
LEAST_COUNT = 5
#: Share from which on a word's count goes to every task: a million words at most.
COMMON = 1e-6
#: Words counted together before they are shuffled.
STRETCH = 1_500_000
#: Runs that a task puts in order or sends at a time.
PORTION = 1 << 20
#: Bytes of text scored with one part of the tree, and the most bits of a sieve, as a power of two.
GROUP_BYTES = 64 << 20
SIEVE_BITS = 28
#: Nats by which a follower, and a context as a whole, must improve the training text's likelihood.
LEAST_GAIN = 8.0
DISCOUNT = 0.5
#: The token that ends every text.
END = np.uint64(0x5EED0FE2D)
_PLACES = np.array([0x9DDFEA08EB382D69, 0xC2B2AE3D27D4EB4F], np.uint64)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, each with its end, and the text that each belongs to."""
    hashes, ends = words(data, offsets)
    return np.insert(hashes, ends[1:], END), np.repeat(np.arange(len(ends) - 1), np.diff(ends) + 1)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The hash of a run from those of the run without its last token and without its first."""
    return mixed(context * _PLACES[0] + shorter * _PLACES[1])


def runs(tokens: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` tokens from each place on; of one token, the token itself."""
    for _ in range(size - 1):
        tokens = joined(tokens[:-1], tokens[1:])
    return tokens


def in_one_text(tokens: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` tokens from each place on belong to one text."""
    inner = tokens != END
    able = np.ones(max(0, len(tokens) - size + 1), bool)
    for i in range(size - 1):
        able &= inner[i:i + len(able)]
    return able


def unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for millions of them, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class Table:
    """Values by 64-bit key, looked up for whole arrays.

    Keys are evenly spread hashes, so few share their leading bits and a search starts at the first
    key that does.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], ~np.uint64(0))  # one more key ends every search
        self.values = values[order]
        self.mask = np.uint64(2 ** max(10, 4 * len(keys)).bit_length() - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.keys[:-1] & self.mask] = True
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(2**bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted`` whose key is known, and the places of these keys here."""
        at = np.flatnonzero(self.maybe[wanted & self.mask])
        looked = wanted[at]
        place = self.first[looked >> self.shift]
        behind = np.flatnonzero(self.keys[place] < looked)
        while len(behind):
            place[behind] += 1
            behind = behind[self.keys[place[behind]] < looked[behind]]
        real = (self.keys[place] == looked) & (place < len(self.values))
        return at[real], place[real]


def free_shuffles(df: DataFrame) -> None:
    """Let Spark delete the shuffle files of ended queries now; it does so when the JVM collects garbage."""
    df.sparkSession.sparkContext._jvm.System.gc()


class Sieve:
    """Tells of 64-bit hashes which are surely not among those it was made of.

    Hashes come from the tasks in ``2 ** deal`` parts by their first bits, 32 further bits of each
    with its count; the sieve holds those that reach ``LEAST_COUNT``. ``words`` sets its size.
    """

    FORM = "part long, hashes binary, counts binary"

    def __init__(self, words: int):
        self.size = min(SIEVE_BITS, max(16, words.bit_length() + 2))
        self.deal = min(self.size - 3, max(2, (words >> 19).bit_length()))
        self.bits = np.zeros(2**self.size // 8, np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.size)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    @staticmethod
    def packed(hashes: np.ndarray, deal: int, least: int = 1) -> pa.RecordBatch:
        """The distinct hashes, each counted ``least`` times or as often as it is there."""
        keys, counts = np.unique(hashes >> np.uint64(32 - deal), return_counts=True)
        counts = np.clip(counts, least, LEAST_COUNT).astype(np.uint8)
        ends = np.searchsorted(keys, np.arange(2**deal + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32)
        columns = [pa.Array.from_buffers(pa.binary(), 2**deal, [None, pa.py_buffer(ends * v.itemsize), pa.py_buffer(v)])
                   for v in (keys.astype(np.uint32), counts)]
        return pa.record_batch([pa.array(np.arange(2**deal)), *columns], names=["part", "hashes", "counts"])

    def add(self, packed: DataFrame) -> None:
        width = self.size - self.deal

        def often(table: pa.Table) -> pa.Table:
            keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                            for c, kind in (("hashes", np.uint32), ("counts", np.uint8)))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            total = np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else first
            held = np.zeros(2**width, bool)
            held[keys[first[total >= LEAST_COUNT]] >> np.uint32(32 - width)] = True
            return pa.table({"part": table["part"][:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

        found = packed.groupBy("part").applyInArrow(often, "part long, bits binary").toArrow()
        for part, bits in zip(found["part"].to_pylist(), found["bits"]):
            at = part * 2**width // 8
            self.bits[at:at + 2**width // 8] |= np.frombuffer(bits.as_buffer(), np.uint8)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of many texts at once."""
    kept, held = [], 0
    for _, data, offsets in documents_of(batches, 0, 1 << 22):
        kept.append(tokens_of(data, offsets)[0])
        held += len(kept[-1])
        if held >= STRETCH:
            yield np.concatenate(kept)
            kept, held = [], 0
    if held:
        yield np.concatenate(kept)


def _word_counts(texts: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _stretches(batches):
            values, count = np.unique(tokens, return_counts=True)
            yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(count)], names=["run", "count"])

    return texts.mapInArrow(counted, "run long, count long").groupBy("run").agg(F.sum("count").alias("count"))


def _frequent_runs(texts: DataFrame, words: int) -> DataFrame:
    """All runs of two or more tokens that occur ``LEAST_COUNT`` times, with their exact counts.

    ``context`` is the run without its last token, ``shorter`` the run without its first.
    """
    context = texts.sparkSession.sparkContext
    sieve = Sieve(words)
    deal = sieve.deal
    for sizes in ([2], range(3, DEPTH + 2)):  # a run is no more frequent than the pairs in it
        shared = context.broadcast(sieve)

        def packed(batches: Iterator[pa.RecordBatch], sizes=sizes, shared=shared) -> Iterator[pa.RecordBatch]:
            for tokens in _stretches(batches):
                pairs = shared.value.may_hold(runs(tokens, 2)) if sizes[0] > 2 else np.ones(len(tokens) - 1, bool)
                found = []
                for size in sizes:
                    able = in_one_text(tokens, size)
                    for i in range(size - 1):
                        able &= pairs[i:i + len(able)]
                    found.append(runs(tokens, size)[able])
                yield Sieve.packed(np.concatenate(found), deal)

        sieve = deepcopy(sieve)
        sieve.add(texts.mapInArrow(packed, Sieve.FORM))
        shared.unpersist()
        free_shuffles(texts)
    shared = context.broadcast(sieve)
    names = ["size", "context", "shorter", "count"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _stretches(batches):
            shorter = tokens
            for size in range(2, DEPTH + 2):
                found = joined(shorter[:-1], shorter[1:])
                able = np.flatnonzero(shared.value.may_hold(found) & in_one_text(tokens, size))
                _, first, count = np.unique(found[able], return_index=True, return_counts=True)
                at = able[first]
                columns = [np.full(len(at), size), shorter[at], shorter[at + 1], count]
                yield pa.record_batch([pa.array(c.view(np.int64)) for c in columns], names=names)
                shorter = found

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = joined(*(batch[c].to_numpy().view(np.uint64) for c in ("context", "shorter")))
            yield batch.append_column("run", pa.array(run.view(np.int64)))

    form = ", ".join(f"{name} long" for name in names)
    frequent = (texts.mapInArrow(counted, form).groupBy(names[:-1]).agg(F.sum("count").alias("count"))
                .where(F.col("count") >= LEAST_COUNT))
    return frequent.mapInArrow(named, f"{form}, run long")


def _grown(frequent: DataFrame, known: DataFrame, slots: int) -> DataFrame:
    """The tree: for each ``run`` what it leaves to shorter contexts (``left``) if it is a kept
    context, and by how much it raises its last word's probability (``follows``) over what word
    counts alone give it if it is a kept context's follower. Both are logarithms.
    """
    spark = known.sparkSession
    folder = new_work_dir(spark, "tree-steps")

    def step(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    frequent = step(frequent, "runs")
    free_shuffles(known)
    alone = (F.col("count") + 1) / F.lit(slots)
    below = known.select("run", "count", alone.alias("chance"), alone.alias("alone"))
    lefts, follows = [], []
    for size in range(2, DEPTH + 2):
        rows = (frequent.where(F.col("size") == size).select("run", "context", "shorter", "count")
                .join(below.select(F.col("run").alias("context"), F.col("count").alias("total")), "context")
                .join(below.select(F.col("run").alias("shorter"), F.col("chance").alias("expected"), "alone"), "shorter")
                .withColumn("new", F.expr("count * ln(count / total / expected)") >= LEAST_GAIN))
        rows = step(rows.drop("shorter"), f"followers-{size}")
        left = (rows.where("new").groupBy("context", "total")
                .agg(F.sum("count").alias("seen"), (1 - F.sum(F.col("count") - DISCOUNT) / F.col("total")).alias("left")))
        rows = (rows.drop("total").join(left, "context", "left")
                .withColumn("chance", (F.col("count") - DISCOUNT) / F.col("total") + F.col("left") * F.col("expected")))
        kept = step(
            rows.where("new").groupBy("context", "total", "seen", "left")
            .agg(F.sum(F.expr("count * ln(chance / expected)")).alias("gain"))
            .where(F.expr("gain + (total - seen) * ln(left)") >= LEAST_GAIN).select("context", "left"), f"contexts-{size}")
        below = step(
            rows.drop("left").join(kept, "context", "left")
            .select("run", "count", "alone", (F.col("new") & F.col("left").isNotNull()).alias("kept"),
                    F.when(F.col("new") & F.col("left").isNotNull(), F.col("chance"))
                    .otherwise(F.coalesce("left", F.lit(1.0)) * F.col("expected")).alias("chance")), f"chances-{size}")
        lefts.append(kept.select(F.col("context").alias("run"), F.log10("left").alias("left"),
                                 F.lit(None).cast("double").alias("follows")))
        follows.append(below.where("kept").select("run", F.lit(None).cast("double").alias("left"),
                                                  F.log10(F.col("chance") / F.col("alone")).alias("follows")))
    entries = reduce(DataFrame.union, lefts + follows)
    tree = stored(entries.groupBy("run").agg(*(F.max(c).cast("float").alias(c) for c in ("left", "follows"))), "tree")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    free_shuffles(known)
    return tree


def score_texts(texts: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``learns`` holds.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the training texts have), ``train_tokens``, ``base_score`` (word counts with one added) and
    ``score`` (the suffix tree). A NULL text is empty and has only its end. Other columns are
    ignored; with no training text every word is new.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    training = texts.where(learns).select(text)
    known = stored(_word_counts(training), "words")
    total, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    slots = total + distinct + 1
    tree = _grown(_frequent_runs(training, total), known, slots)

    sieve = Sieve(total)
    deal = sieve.deal
    sieve.add(tree.select("run").mapInArrow(
        lambda batches: (Sieve.packed(b.column(0).to_numpy().view(np.uint64), deal, LEAST_COUNT) for b in batches),
        Sieve.FORM))
    common = known.where(F.col("count") >= COMMON * total).toArrow()
    frequent_words = Table(common["run"].to_numpy().view(np.uint64), np.log10((common["count"].to_numpy() + 1) / slots))
    shared = texts.sparkSession.sparkContext.broadcast((frequent_words, sieve))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs in a group's texts that the tree may have."""
        found, fresh, place = [np.zeros(0, np.uint64)], 0, None
        for batch, data, offsets in documents_of(batches, size=1 << 21):
            place = batch["place"][0]
            tokens, _ = tokens_of(data, offsets)
            for size in range(1, DEPTH + 2):
                run = runs(tokens, size)
                found.append(unique(run[shared.value[1].may_hold(run)]))
                fresh += len(found[-1])
            if fresh > len(found[0]) + PORTION:
                found, fresh = [unique(np.concatenate(found))], 0
        run = unique(np.concatenate(found)).view(np.int64)
        for at in range(0, len(run), PORTION):
            some = run[at:at + PORTION]
            yield pa.record_batch([pa.repeat(place, len(some)), pa.array(some)], names=["place", "run"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores a group's texts as they come, after its part of the tree."""
        kept, tables = [], None
        for batch in batches:
            branches = batch.num_rows - batch["run"].null_count
            if branches:
                part = batch.slice(0, branches)
                kept.append([part[c].to_numpy(zero_copy_only=False) for c in ("run", "left", "follows")])
            if branches < batch.num_rows:
                if tables is None:
                    run, *values = map(np.concatenate, zip(*kept)) if kept else np.zeros((3, 0), np.int64)
                    tables = [Table(run[real].view(np.uint64), v[real]) for v in values for real in [~np.isnan(v)]]
                    kept.clear()
                yield from scored_texts(batch.slice(branches), *tables)

    def scored_texts(texts: pa.RecordBatch, left: Table, follows: Table) -> Iterator[pa.RecordBatch]:
        words_held = shared.value[0]
        for batch, data, offsets in documents_of([texts], size=1 << 21):
            tokens, owner = tokens_of(data, offsets)
            base = np.full(len(tokens), np.nan)
            at, place = words_held.find(tokens)
            base[at] = words_held.values[place]
            change = np.zeros(len(tokens))
            open_ = np.ones(len(tokens), bool)
            for size in range(DEPTH, 0, -1):
                at, place = left.find(runs(tokens, size)[:-1])
                real = (owner[at] == owner[at + size]) & open_[at + size]
                at, place = at[real], place[real]
                hit, follower = follows.find(runs(tokens, size + 1)[at])
                change[at + size] += left.values[place]
                sure = at[hit] + size
                change[sure] += follows.values[follower] - left.values[place[hit]]
                open_[sure] = False
            count = batch.num_rows
            rare = np.flatnonzero(np.isnan(base))
            ends = np.searchsorted(owner[rare], np.arange(count + 1))
            sums = [np.bincount(owner, w, count) for w in (np.nan_to_num(base), change)]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.bincount(owner, minlength=count)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens[rare].view(np.int64)))],
                names=["id", "n_tokens", "base", "change", "rare"])

    narrow = texts.select(F.col(id_col).alias("id"), text)
    groups = 1 + narrow.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // GROUP_BYTES
    # A group is a partition. As both sides are dealt alike, they meet without another shuffle of the texts.
    grouped = narrow.withColumn("place", F.xxhash64("id", "text")).repartition(groups, "place")
    branches = grouped.mapInArrow(asked, "place long, run long").join(tree, "run").repartition(groups, "place")
    id_type = narrow.schema["id"].dataType.simpleString()
    parts = stored(
        branches.unionByName(grouped, allowMissingColumns=True).repartition(groups, "place")
        .select("id", "text", "run", "left", "follows").sortWithinPartitions(F.col("run").isNull())
        .mapInArrow(scored, f"id {id_type}, n_tokens long, base double, change double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "parts")
    count = F.coalesce("count", F.lit(0))
    rest = (parts.select("row", F.explode("rare").alias("run")).join(known, "run", "left").groupBy("row")
            .agg(F.sum(F.log10((count + 1) / F.lit(slots))).alias("rest"), F.count_if(count == 0).alias("new")))
    base = F.col("base") + F.coalesce("rest", F.lit(0.0))
    return parts.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_tokens") - F.coalesce("new", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("change")).alias("score"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen one in seven, chosen by id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = read_table(spark, data_dir, "documents")
    return (score_texts(documents, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
