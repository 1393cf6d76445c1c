"""Token counts of byte-level byte-pair vocabularies, without building token ids.

A text is cut into pre-tokens; inside each, the adjacent pair with the lowest merge rank is
merged until no known pair is left. The count is the number of starting bytes less the number of
merges, so no merged string is ever looked up in the vocabulary.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.resources import tokenizer_file
from kestrel.sources.tables import read_table

#: The word pattern of byte-level vocabularies: contractions, letters, digits, signs, white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-token counts kept per Python worker; the store starts again when it is full.
KNOWN_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merged_length(symbols: list[int], ranks: dict[int, int]) -> int:
    """How many symbols are left after all merges.

    ``ranks`` maps a pair, packed as ``left << 20 | right``, to its rank; the merge of rank r makes
    symbol 256 + r. The symbols form a doubly linked list, and a heap holds the mergeable
    neighbours by rank, then by position. An entry whose pair has changed meanwhile is skipped.
    """
    left = end = len(symbols)
    symbols.append(-1)
    after = [*range(1, end + 1), end]
    before = [*range(-1, end)]
    rank_of = ranks.get
    heap = [rank << 32 | i for i in range(end - 1)
            if (rank := rank_of(symbols[i] << 20 | symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        i, rank = entry & 0xFFFFFFFF, entry >> 32
        j = after[i]
        if symbols[i] < 0 or rank_of(symbols[i] << 20 | symbols[j]) != rank:
            continue
        symbols[i], symbols[j] = 256 + rank, -1
        left -= 1
        after[i] = k = after[j]
        before[k] = i
        if k < end and (rank := rank_of(symbols[i] << 20 | symbols[k])) is not None:
            heapq.heappush(heap, rank << 32 | i)
        h = before[i]
        if h >= 0 and (rank := rank_of(symbols[h] << 20 | symbols[i])) is not None:
            heapq.heappush(heap, rank << 32 | h)
    return left


@lru_cache(maxsize=1)
def _newer_characters() -> frozenset[str]:
    """Letters and digits that are younger than Python's own character table.

    Libraries of different age disagree on these, so a text that holds one is cut by the
    vocabulary's own library.
    """
    word = regex.compile(r"[\p{L}\p{N}]")
    return frozenset(c for c in map(chr, range(0x110000))
                     if unicodedata.category(c) == "Cn" and word.match(c))


class TokenCounter(dict):
    """Token counts by pre-token; a missing one is worked out by merging."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        from tokenizers import Tokenizer

        described = json.loads(vocabulary)
        symbols = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.ranks: dict[int, int] = {}
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[symbols[left] << 20 | symbols[right]] = rank
            symbols[left + right] = 256 + rank
        self.library_cut = Tokenizer.from_str(vocabulary.decode()).pre_tokenizer.pre_tokenize_str
        special = [regex.escape(t["content"]) for t in described["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        count = merged_length([*word.encode()], self.ranks)
        if len(word) <= 40:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string inside it is one token."""
        parts = [text]
        if self.special and self.special.search(text):
            parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.cut(p))) for p in parts)

    def cut(self, text: str) -> list[str]:
        if text.isascii() or _newer_characters().isdisjoint(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.library_cut(text)]


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(texts: DataFrame, vocabulary: bytes, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, one row per input row.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    A NULL text counts as empty. Other columns are ignored, whatever their names; rows with
    equal ids each get their own row; an empty table gives an empty result. ``vocabulary`` is
    the content of a byte-level vocabulary file with merges.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = texts.select(F.col(id_col).alias("id"), text.alias("text"),
                          F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return (narrow.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, to find those longer than a 512-token context."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        tokenizer_file("byte_bpe_50k.json"))
