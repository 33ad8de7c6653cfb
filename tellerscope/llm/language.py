"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, one pass forwards and
one backwards, and gives every byte position a probability for each language.
A document's probabilities are the means over all its positions, so the whole
text counts, whatever its length. Training is backpropagation through time in
numpy on a bounded sample of labelled rows; labelling runs in Spark tasks.

Rows: a text that is null or has no letter is ``UNKNOWN`` with score 0, as is
every text when nothing was labelled. Repeated rows get equal answers, an
empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.texts import text_bytes, text_slices

UNKNOWN = "und"
WINDOW = 64
TEXT_WINDOWS = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class GatedReader:
    """One direction of the network: input tables by byte, recurrent weights and biases."""

    inputs: np.ndarray  # (256, 3 * hidden): update gate, reset gate, candidate
    gates: np.ndarray  # (hidden, 2 * hidden)
    candidate: np.ndarray  # (hidden, hidden)

    @classmethod
    def start(cls, hidden: int, rng: np.random.Generator) -> GatedReader:
        scale = hidden ** -0.5
        shapes = ((256, 3 * hidden), (hidden, 2 * hidden), (hidden, hidden))
        return cls(*(rng.normal(0, scale, shape).astype(np.float32) for shape in shapes))

    def step(self, h: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """State after one more byte of every window, with the values its gradient needs."""
        size, x = h.shape[1], self.inputs[codes]
        gates = _sigmoid(x[:, :2 * size] + h @ self.gates)
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(x[:, 2 * size:] + (reset * h) @ self.candidate)
        return new + update * (h - new), h, gates, new

    def backwards(self, codes: np.ndarray, trail: list[tuple], errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given the error at every step's state."""
        into, on_gates, on_candidate = (np.zeros_like(x) for x in (self.inputs, self.gates, self.candidate))
        size, carried = len(self.gates), np.zeros_like(errors[0])
        for k in reversed(range(len(trail))):
            _, h, gates, new = trail[k]
            update, reset = gates[:, :size], gates[:, size:]
            error = errors[k] + carried
            d_new = error * (1 - update) * (1 - new * new)
            d_gated = d_new @ self.candidate.T
            d_gates = np.hstack([error * (h - new), d_gated * h]) * gates * (1 - gates)
            on_candidate += (reset * h).T @ d_new
            on_gates += h.T @ d_gates
            np.add.at(into, codes[k], np.hstack([d_gates, d_new]))
            carried = error * update + d_gated * reset + d_gates @ self.gates.T
        return [into, on_gates, on_candidate]


@dataclass
class ByteLanguageModel:
    """Two readers and the layer that turns their states into language probabilities."""

    languages: list[str]
    hidden: int = 10
    seed: int = 11
    forward: GatedReader = field(init=False)
    backward: GatedReader = field(init=False)
    out: np.ndarray = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.forward, self.backward = GatedReader.start(self.hidden, rng), GatedReader.start(self.hidden, rng)
        self.out = np.zeros((2 * self.hidden + 1, len(self.languages)), np.float32)

    def _read(self, reader: GatedReader, codes: np.ndarray) -> list[tuple]:
        h, trail = np.zeros((codes.shape[1], self.hidden), np.float32), []
        for row in codes:
            trail.append(reader.step(h, row))
            h = trail[-1][0]
        return trail

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = ahead @ self.out[:self.hidden] + back @ self.out[self.hidden:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def window_sums(self, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Sum of the position probabilities of every window; ``codes`` and ``mask`` are (position, window)."""
        ahead, h = np.empty((*codes.shape, self.hidden), np.float32), np.zeros((codes.shape[1], self.hidden), np.float32)
        for k, row in enumerate(codes):
            h = ahead[k] = self.forward.step(h, row)[0]
        h, sums = np.zeros_like(h), np.zeros((codes.shape[1], len(self.languages)))
        for k in reversed(range(len(codes))):
            h = self.backward.step(h, codes[k])[0]
            sums += self._label(ahead[k], h) * mask[k][:, None]
        return sums

    def fit(self, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.02) -> None:
        """Train on labelled windows with Adam; every position is asked for its document's language."""
        rng = np.random.default_rng(self.seed + 1)
        weights = [self.out, *vars(self.forward).values(), *vars(self.backward).values()]
        means, squares = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
        for turn in range(1, steps + 1):
            chosen = rng.integers(0, codes.shape[1], batch)
            own, seen, wanted = codes[:, chosen], mask[:, chosen], labels[chosen]
            ahead = self._read(self.forward, own)
            back = self._read(self.backward, own[::-1])
            states = np.concatenate([np.stack([x[0] for x in ahead]), np.stack([x[0] for x in back[::-1]])], axis=2)
            error = self._label(states[..., :self.hidden], states[..., self.hidden:])
            error[:, np.arange(batch), wanted] -= 1
            error *= (seen / max(1, seen.sum()))[..., None]
            on_out = np.vstack([np.tensordot(states, error, ([0, 1], [0, 1])), error.sum((0, 1))[None]])
            d_states = error @ self.out[:-1].T
            slopes = [
                on_out,
                *self.forward.backwards(own, ahead, d_states[..., :self.hidden]),
                *self.backward.backwards(own[::-1], back, d_states[::-1, :, self.hidden:]),
            ]
            speed = rate * min(1, 2 * (1 - turn / (steps + 1)))
            for weight, mean, square, slope in zip(weights, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= speed * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of texts in windows: codes and mask as (position, window), and the text of every window."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    begin = offsets[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = begin + np.arange(WINDOW)[:, None]
    mask = place < offsets[1:][text]
    return np.where(mask, data[np.minimum(place, max(0, len(data) - 1))], 32), mask, text


def train_language_model(labelled: DataFrame, sample_rows: int = 4_000, rows_per_language: int = 40, seed: int = 11) -> ByteLanguageModel | None:
    """Fit a model on rows of (text, lang); None if there is no labelled text.

    Every language that occurs is learned. About ``sample_rows`` rows are taken,
    or ``rows_per_language`` for each language if that is more, spread evenly
    over the languages by a hash of the text, with up to ``TEXT_WINDOWS``
    windows of each from all over its text. The network and its training grow
    with the number of languages. One row for each language name is collected.
    """
    labelled = labelled.where("lang is not null and trim(text) != ''").select("text", "lang")
    found = labelled.groupBy("lang").count().collect()
    if not found:
        return None
    sample_rows = max(sample_rows, rows_per_language * len(found))
    share = sample_rows / len(found)
    limits = [(row["lang"], int(min(1, share / row["count"]) * (1 << 30))) for row in found]
    wanted = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= F.col("most")
    whole = F.encode("text", "utf-8")
    stride = F.greatest(F.lit(WINDOW), F.floor(F.octet_length("text") / TEXT_WINDOWS).cast("int"))
    windows = F.transform(F.sequence(F.lit(0), F.lit(TEXT_WINDOWS - 1)), lambda k: F.substring(whole, k * stride + 1, F.lit(WINDOW)))
    known = labelled.sparkSession.createDataFrame(limits, "lang string, most long")
    sample = labelled.join(F.broadcast(known), "lang").where(wanted).select("lang", windows.alias("windows"), F.xxhash64("text").alias("key"))
    rows = sample.orderBy("key", "lang").limit(2 * sample_rows).select("lang", F.explode("windows").alias("text")).where("octet_length(text) > 0").collect()
    languages = sorted({row["lang"] for row in rows})
    texts = [bytes(row["text"]) for row in rows]
    codes, mask, text = _windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    labels = np.array([languages.index(row["lang"]) for row in rows])[text]
    model = ByteLanguageModel(languages, hidden=max(10, math.isqrt(4 * len(languages))), seed=seed)
    model.fit(codes, mask, labels, steps=max(250, 3 * len(languages)))
    return model


def with_languages(docs: DataFrame, model: ByteLanguageModel | None, block: int = 4_096) -> DataFrame:
    """``docs`` with a column ``language`` (one of that name is replaced).

    It holds ``lang_pred``, the most probable language, and ``score``, its mean
    probability over all positions.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text_slices(batches, max_bytes=2 << 20):
            data, offsets = text_bytes(batch.column("text"))
            sums = np.zeros((batch.num_rows, len(own.languages) if own else 1))
            if own:
                codes, mask, text = _windows(data, offsets)
                for k in range(0, len(text), block):
                    part = slice(k, k + block)
                    np.add.at(sums, text[part], own.window_sums(codes[:, part], mask[:, part]))
            shares = sums / np.maximum(1, np.diff(offsets))[:, None]
            place = batch.schema.get_field_index("language")
            known = np.array(batch.column(place).field("lang_pred").is_valid()) & (own is not None)
            names = [own.languages[k] if ok else UNKNOWN for k, ok in zip(shares.argmax(axis=1).tolist(), known.tolist())]
            scores = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            found = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])
            yield batch.set_column(place, "language", found)

    worded = F.when(F.col("text").rlike(r"\p{L}"), F.lit(""))
    rows = docs.withColumn("language", F.struct(worded.alias("lang_pred"), F.lit(None).cast("double").alias("score")))
    return rows.mapInArrow(label, rows.schema)


def predict_languages(docs: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row."""
    return with_languages(docs.select("doc_id", "text"), model).select("doc_id", "language.lang_pred", "language.score")
