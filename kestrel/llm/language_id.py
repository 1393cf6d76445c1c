"""Language identification by a small convolutional network over bytes.

Each byte has a learned vector; filters of several widths slide over fixed-length windows of
bytes, the strongest response of each filter in a window is kept, and a softmax layer turns these
into language probabilities. The network is trained with NumPy on a bounded sample of labelled
texts and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.byte_text import documents_of, text_bytes
from kestrel.sources.tables import read_table

#: Bytes in a window, and the byte that fills up the last one.
WINDOW = 256
FILLER = 32
WIDTHS = (2, 3, 4)
FILTERS = 12
VECTOR = 6
#: Training sample: at most this many texts of a language, each seen through this many windows.
TEXTS_PER_LANGUAGE = 500
WINDOWS_PER_TEXT = 4
EPOCHS = 12
#: What a text is called that has no letter.
UNKNOWN = "und"


class ByteNetwork:
    """The network's weights, its training and its predictions."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        reach = max(WIDTHS) * VECTOR
        # Narrower filters are wide ones whose last weights stay zero.
        self.reach = np.concatenate([np.repeat(np.arange(reach)[:, None] < w * VECTOR, FILTERS, 1)
                                     for w in WIDTHS], axis=1)
        pooled = FILTERS * len(WIDTHS)
        self.weights = {
            "vectors": draw.normal(0, 0.5, (256, VECTOR)),
            "filters": draw.normal(0, 0.3, (reach, pooled)) * self.reach,
            "filter_bias": np.zeros(pooled),
            "classes": draw.normal(0, 0.1, (pooled, len(languages))),
            "class_bias": np.zeros(len(languages)),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _stretches(self, windows: np.ndarray) -> np.ndarray:
        """The byte vectors under the filters at each place of each window."""
        vectors = self.weights["vectors"][windows].reshape(len(windows), -1)
        places = WINDOW - max(WIDTHS) + 1
        step = vectors.strides[1]
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(
            vectors, (len(windows), places, max(WIDTHS) * VECTOR),
            (vectors.strides[0], VECTOR * step, step)))

    def _classified(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.tanh(pooled) @ self.weights["classes"] + self.weights["class_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each window."""
        result = [np.zeros((0, len(self.languages)), np.float32)]
        for start in range(0, len(windows), 64):
            under = self._stretches(windows[start:start + 64])
            response = (under.reshape(-1, under.shape[2]) @ self.weights["filters"])
            pooled = response.reshape(*under.shape[:2], -1).max(axis=1)
            result.append(self._classified(pooled + self.weights["filter_bias"]))
        return np.concatenate(result)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 11) -> None:
        """Fit all weights by Adam steps on the cross-entropy of batches of 64 windows."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(windows))
            for start in range(0, len(order), 64):
                batch = order[start:start + 64]
                step += 1
                for name, slope in self._slopes(windows[batch], labels[batch]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    self.weights[name] -= (0.005 * (mean[name] / (1 - 0.9**step)) / (
                        np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        under = self._stretches(windows)
        response = under @ self.weights["filters"]
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + self.weights["filter_bias"]
        wrong = self._classified(pooled)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        back = (wrong @ self.weights["classes"].T) * (1 - np.tanh(pooled)**2)
        # Only the place with the strongest response of a filter passes a slope back.
        strongest = under[np.arange(len(windows))[:, None], best]
        vectors = np.zeros_like(self.weights["vectors"])
        to_bytes = back[:, :, None] * self.weights["filters"].T
        for k in range(max(WIDTHS)):
            np.add.at(vectors, np.take_along_axis(windows, best + k, 1),
                      to_bytes[:, :, k * VECTOR:(k + 1) * VECTOR])
        return {"vectors": vectors,
                "filters": np.einsum("bfr,bf->rf", strongest, back) * self.reach,
                "filter_bias": back.sum(axis=0),
                "classes": np.tanh(pooled).T @ wrong,
                "class_bias": wrong.sum(axis=0)}


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, the text of each, and how many bytes of it are real."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    filled = np.full(len(owner) * WINDOW, FILLER, np.uint8)
    for start, to, size in zip(offsets[:-1], first * WINDOW, sizes):
        filled[to:to + size] = data[start:start + size]
    real = np.minimum(WINDOW, sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW)
    return filled.reshape(-1, WINDOW), owner, real


def train_network(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``TEXTS_PER_LANGUAGE`` texts of each label, chosen by a hash of their id.

    Rows without a label or a letter are left out; None if no row is left. Only the sampled
    windows, ``WINDOWS_PER_TEXT`` spread over each text, reach the driver.
    """
    usable = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(label_col).alias("label"), F.xxhash64(F.col(id_col)).alias("turn"), F.col(text_col).alias("text"))
    # One row for each label says up to which hash its texts are chosen, so no text is shuffled.
    last = (usable.select("label", "turn")
            .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("turn")))
            .where(F.col("place") <= TEXTS_PER_LANGUAGE).groupBy("label").agg(F.max("turn").alias("last")))
    spread = F.expr(f"""transform(sequence(0, {WINDOWS_PER_TEXT - 1}), i -> substring(text, int(
        1 + i * greatest(length(text) - {WINDOW}, 0) / {WINDOWS_PER_TEXT - 1}), {WINDOW}))""")
    sample = (usable.join(F.broadcast(last), "label").where("turn <= last")
              .select("label", "turn", F.explode(F.array_distinct(spread)).alias("text")).distinct()
              .orderBy("label", "text").select("label", "text").toArrow())
    if not sample.num_rows:
        return None
    labels, codes = np.unique(np.array(sample["label"].to_pylist(), object), return_inverse=True)
    data, offsets = text_bytes(sample["text"].combine_chunks())
    windows = np.full((len(codes), WINDOW), FILLER, np.uint8)
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        windows[row, :min(end - start, WINDOW)] = data[start:end][:WINDOW]
    network = ByteNetwork(labels.tolist())
    network.train(windows, codes)
    return network


def identify_languages(texts: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The most probable language of every whole text: the id, ``lang_pred`` and ``score``.

    The score is the mean probability over the text's windows, weighted by their bytes. A NULL
    text, a text without a letter, or any text if there is no network, is ``und`` with score 0.
    One row per input row; other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, data, offsets in documents_of(batches, size=1 << 20):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model and len(data):
                windows, owner, real = windows_of(data, offsets)
                total = np.zeros((batch.num_rows, len(model.languages)))
                np.add.at(total, owner, model.probabilities(windows) * real[:, None])
                scores = total.max(axis=1) / np.maximum(np.diff(offsets), 1)
                best = total.argmax(axis=1)
                names = [model.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, scores)]
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()),
                                   pa.array(np.clip(scores, 0, 1))], names=["id", "lang_pred", "score"])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).otherwise("")
    narrow = texts.select(F.col(id_col).alias("id"), lettered.alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    return (narrow.mapInArrow(predicted, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that has not seen the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    network = train_network(documents.where(~F.coalesce(held_out(), F.lit(True))))
    return (identify_languages(documents, network)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
