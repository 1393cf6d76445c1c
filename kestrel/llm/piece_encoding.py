"""Exact encoding and decoding with a merge-type SentencePiece vocabulary.

Plain encoding merges neighbouring pieces by score until nothing merges. The same result is found
here from left to right: take the longest piece that starts at the current position; keep it if it
is compatible with the piece before it, that is, if merging the text of the two alone gives just
these two; otherwise try its next shorter prefix, and step back when none is left. Positions from
which no encoding can go on are marked in a bit field, so none is tried twice and the work stays
linear in the length of the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.byte_text import documents_of
from kestrel.llm.resources import tokenizer_file
from kestrel.sources.tables import read_table

#: The visible mark that pieces hold in place of a space.
SPACE = "▁"
#: Encodings of short stretches kept per Python worker; the store starts again when it is full.
KNOWN_STRETCHES = 600_000


class PieceCodec:
    """Encoder and decoder of one vocabulary with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surfaces: list[bytes] = []
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i):
                self.surfaces.append(b"")
            elif library.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        self.packed = {piece: np.array([i], "<u4").tobytes() for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # No piece goes on past a space mark that follows another character, so no merge crosses
        # that place and the stretches between such places are encoded on their own.
        # The same holds around control characters that are in no piece.
        letters = {c for piece in self.ids for c in piece}
        alone = "".join(f"\\x{c:02x}" for c in range(32) if chr(c) not in letters)
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.stretches = re.compile(
            "(?s).+" if crossing else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]+").findall
        self.known: dict[str, bytes] = {}
        self.compatible = lru_cache(maxsize=200_000)(self._compatible)

    def merge(self, text: str) -> list[str]:
        """Encode a short text by its definition: best score first, then leftmost."""
        parts = list(text)
        while True:
            merges = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not merges:
                return parts
            i = min(merges)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _shorter(self, piece: str) -> str:
        """The longest shorter prefix that is a piece or one character; empty if there is none."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1)
                     if n == 1 or piece[:n] in self.ids), "")

    def pieces(self, text: str) -> list[str]:
        """The pieces of a stretch, found by longest matches and backtracking."""
        size = len(text)
        longest = [1] * size
        for last, length in self.automaton.iter(text):
            if length > longest[last - length + 1]:
                longest[last - length + 1] = length
        compatible = self.compatible
        failed = bytearray(size // 8 + 1)
        found = [""]
        at = 0
        piece = text[:longest[0]]
        while at < size:
            to = at + len(piece)
            if not failed[to >> 3] >> (to & 7) & 1 and compatible(found[-1], piece):
                found.append(piece)
                at = to
                if at < size:
                    piece = text[at:at + longest[at]]
            elif shorter := self._shorter(piece):
                piece = shorter
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found[1:]

    def _as_bytes(self, character: str) -> bytes:
        """The ids of a character that is no piece: one for each of its bytes."""
        return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()

    def _stretch(self, text: str) -> bytes:
        """The ids of a stretch as little-endian 32-bit integers."""
        packed = b"".join([self.packed.get(piece) or self._as_bytes(piece)
                           for piece in self.pieces(text)])
        if len(text) <= 40:
            if len(self.known) >= KNOWN_STRETCHES:
                self.known.clear()
            self.known[text] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text between the begin and the end id."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        known = self.known.get
        packed = b"".join([known(s) or self._stretch(s) for s in self.stretches(marked)])
        return np.concatenate([np.array([self.begin], "<u4"), np.frombuffer(packed, "<u4"),
                               np.array([self.end], "<u4")])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        joined = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode(texts: DataFrame, model: bytes, text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """Add the ids of every text, begin and end ids included, as an array column at the end.

    A NULL text is encoded as an empty one. All other columns stay; a column that already has
    the name ``ids_col`` is replaced. Texts are encoded and handed back a megabyte at a time.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rest = texts.select(*(F.col(f"`{c}`") for c in texts.columns if c != ids_col))
    at = rest.columns.index(text_col)

    def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part, _, _ in documents_of(batches, at, 1 << 20):
            ids = [codec.encode(text.as_py() or "") for text in part.column(at)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield part.append_column(ids_col, pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))

    return rest.mapInArrow(with_ids, T.StructType([*rest.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: bytes, ids_col: str = "token_ids",
           text_col: str = "text") -> DataFrame:
    """Replace or add ``text_col`` with the text of the ids; NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text_of(column):
        codec = _codec(shared.value)
        return column.map(codec.decode)

    none = F.array().cast("array<int>")
    return encoded.withColumn(text_col, text_of(F.coalesce(F.col(ids_col), none)))


def round_trip_digests(texts: DataFrame, model: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results.

    One row per input row: the id, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (UTF-8). Ids and texts stay in the Python worker, so
    nothing longer than a digest goes back. A NULL text counts as empty; other columns are
    ignored; an empty table gives an empty result.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, packed, decoded = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                packed.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(packed, pa.string()),
                 pa.array(decoded, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = texts.select(id_col, text_col)
    id_type = narrow.schema[id_col].dataType.simpleString()
    return narrow.mapInArrow(
        digests, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the encoded and the decoded form of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"),
                              tokenizer_file("piece_bpe_32k.model"))
