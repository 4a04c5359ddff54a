"""Identifies the language of texts by a bidirectional gated recurrent network over bytes.

One network reads the bytes forwards, one backwards; from both states every
position gets a probability for each language, and a document's probabilities are
the means over all its positions. The network is written and trained in NumPy by
backpropagation through time, on short excerpts of a bounded sample of documents.
Prediction reads whole texts, cut into segments that run through the network side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmine.llm.chunks import slices
from retailmine.llm.shared import built, sampled_texts

UNDETERMINED = "und"
FOUND = [("lang", pa.string()), ("score", pa.float64())]
HIDDEN = 8
SEGMENT = 64
#: Segments that run through the network together; their states fit a core's cache.
SIDE_BY_SIDE = 1024


def transposed(x: np.ndarray) -> np.ndarray:
    """With the last two axes swapped."""
    return x.swapaxes(-1, -2)


@dataclass
class ByteTagger:
    """Weights of both directions: inputs (2 x 3H x 256), recurrent (2 x 3H x H), output (2 x L x H) and bias (L x 1).

    The 3H rows are the keep gate, the reset gate and the new state. Arrays over a batch have
    the segments on their last axis, so each gate is one contiguous block.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, languages: list[str], seed: int = 7) -> ByteTagger:
        draw, h, n = np.random.default_rng(seed), HIDDEN, len(languages)
        shapes = (2, 3 * h, 256), (2, 3 * h, h), (2, n, h)
        return cls(languages, *[draw.normal(0, 0.3, s).astype("float32") for s in shapes], np.zeros((n, 1), "float32"))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (step, direction, H, segment) for bytes (segment, step); direction 1 reads from the end.

        `trace` gets what backpropagation needs of each step.
        """
        h, half = HIDDEN, np.float32(0.5)
        rows = np.stack([data.T, data.T[::-1]], axis=1).astype("intp")
        state = np.zeros((2, h, len(data)), "float32")
        states = np.empty((len(rows), *state.shape), "float32")
        own = np.empty((2, 3 * h, len(data)), "float32")
        for step, row in enumerate(rows):
            for direction in (0, 1):
                np.take(self.inputs[direction], row[direction], axis=1, out=own[direction], mode="clip")
            past = self.recurrent @ state
            gates = own[:, : 2 * h] + past[:, : 2 * h]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            keep, reset = gates[:, :h], gates[:, h:]
            new = reset * past[:, 2 * h :]
            new += own[:, 2 * h :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((row, state, keep, reset, new, past[:, 2 * h :]))
            state = state - new
            state *= keep
            state += new
            states[step] = state
        return states

    def position_probabilities(self, states: np.ndarray) -> np.ndarray:
        """Probabilities (step, language, segment)."""
        scores = self.output[0] @ states[:, 0]
        scores += self.output[1] @ states[::-1, 1]
        scores += self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted cross-entropy over all positions, by backpropagation through time."""
        h, n, trace = HIDDEN, len(data), []
        states = self.states(data, trace)
        error = self.position_probabilities(states)
        error[:, target, np.arange(n)] -= 1
        error *= (weight / weight.sum()).T[:, None, :]
        d_output = np.stack([(error @ transposed(s)).sum(0) for s in (states[:, 0], states[::-1, 1])])
        d_states = np.stack([transposed(self.output[0]) @ error, transposed(self.output[1]) @ error[::-1]], axis=1)
        d_recurrent, d_own = np.zeros_like(self.recurrent), np.empty((len(trace), 2, 3 * h, n), "float32")
        carried = np.zeros((2, h, n), "float32")
        for step in range(len(trace) - 1, -1, -1):
            _, before, keep, reset, new, past = trace[step]
            carried = carried + d_states[step]
            d_new = carried * (1 - keep) * (1 - new * new)
            d_gates = [carried * (before - new) * keep * (1 - keep), d_new * past * reset * (1 - reset)]
            d_own[step] = np.concatenate([*d_gates, d_new], axis=1)
            d_past = np.concatenate([*d_gates, d_new * reset], axis=1)
            d_recurrent += d_past @ transposed(before)
            carried = carried * keep + transposed(self.recurrent) @ d_past
        d_inputs = np.empty_like(self.inputs)
        for direction in (0, 1):
            rows = np.concatenate([t[0][direction] for t in trace])
            for gate in range(3 * h):
                d_inputs[direction, gate] = np.bincount(rows, d_own[:, direction, gate].ravel(), 256)
        return [d_inputs, d_recurrent, d_output, error.sum((0, 2))[:, None]]

    def document_probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean probabilities over all positions of each text; zeros for an empty text."""
        data = [(t or "").encode() for t in texts]
        cut = [-(-len(d) // SEGMENT) for d in data]
        joined = b"".join(d.ljust(n * SEGMENT) for d, n in zip(data, cut))
        segments = np.frombuffer(joined, "uint8").reshape(-1, SEGMENT)
        owner = np.repeat(np.arange(len(data)), cut)
        used = np.full(len(segments), SEGMENT)
        for at, d in zip(np.cumsum(cut), data):
            if d:
                used[at - 1] = len(d) - (-(-len(d) // SEGMENT) - 1) * SEGMENT
        total = np.zeros((len(data), len(self.languages)))
        for at in range(0, len(segments), SIDE_BY_SIDE):
            part = slice(at, at + SIDE_BY_SIDE)
            found = self.position_probabilities(self.states(segments[part]))
            found *= (np.arange(SEGMENT)[:, None] < used[part])[:, None, :]
            np.add.at(total, owner[part], found.sum(0).T)
        return total / np.maximum(1, [[len(d)] for d in data])


def train_tagger(texts: list[str], languages: list[str], steps: int = 350, batch: int = 160, seed: int = 7) -> ByteTagger:
    """A tagger trained on excerpts with their languages, each language equally often.

    Blank excerpts teach nothing; a language needs one that isn't. If there are more languages than a batch has
    places, they take turns, and the steps grow with their number.
    """
    names = sorted({own for t, own in zip(texts, languages) if t.strip()})
    steps = max(steps, 50 * -(-len(names) // batch))
    tagger, draw = ByteTagger.random(names, seed), np.random.default_rng(seed)
    data = [t.encode() for t in texts]
    by_language = [[d for d, own in zip(data, languages) if own == name and d.strip()] for name in names]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in tagger.weights]
    for step in range(1, steps + 1):
        target = (np.arange(batch) + (step - 1) * batch) % len(names)
        chosen = [by_language[t][draw.integers(len(by_language[t]))] for t in target]
        starts = [draw.integers(max(1, len(d) - SEGMENT + 1)) for d in chosen]
        parts = [d[s : s + draw.integers(8, SEGMENT + 1)] for d, s in zip(chosen, starts)]
        weight = np.array([[i < len(p) for i in range(SEGMENT)] for p in parts], "float32")
        segment = np.frombuffer(b"".join(p.ljust(SEGMENT) for p in parts), "uint8").reshape(-1, SEGMENT)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, (mean, square), g in zip(tagger.weights, moments, tagger.gradients(segment, target, weight)):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype("float32")
    return tagger


def learn_languages(docs: DataFrame, per_language: int = 1500, text: str = "text", lang: str = "lang") -> ByteTagger | None:
    """Trains on about `per_language` different texts of each language, chosen by a hash.

    One excerpt of 200 characters is taken of each, from a place where the text isn't blank. Rows without a language or
    text are left out; None when no row is left.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"[^\s\x00-\x20]")).select(F.col(text).alias("t"), F.col(lang).alias("l"))
    start = F.pmod(F.xxhash64("t"), F.greatest(F.lit(1), F.length("t") - 200)).cast("int") + 1
    drawn, head = F.substring("t", start, F.lit(200)), F.substring(F.regexp_replace("t", r"^[\s\x00-\x20]+", ""), 1, 200)
    excerpt = F.when(drawn.rlike(r"[^\s\x00-\x20]"), drawn).otherwise(head)
    chosen = sampled_texts(rows, "t", "l", per_language).select("l", excerpt.alias("t"))
    excerpts = sorted(map(tuple, chosen.collect()))
    return train_tagger([t for _, t in excerpts], [name for name, _ in excerpts]) if excerpts else None


def predict_language(docs: DataFrame, tagger: ByteTagger | None, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the predicted language as column `lang` and its pooled probability as `score`.

    A null text, a text without a letter, and any text when there is no tagger get
    `und` and 0. Every byte of the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.struct(FOUND)), *map(predict_slice, slices(texts))])

    def predict_slice(texts: pa.Array) -> pa.Array:
        values, tagger = texts.to_pylist(), built(shared, lambda x: x)
        lettered = [tagger is not None and any(map(str.isalpha, t or "")) for t in values]
        names, scores = [UNDETERMINED] * len(values), np.zeros(len(values))
        at = np.flatnonzero(lettered)
        if len(at):
            found = tagger.document_probabilities([values[i] for i in at])
            scores[at] = np.clip(found.max(1), 0, 1)
            for i, best in zip(at, found.argmax(1)):
                names[i] = tagger.languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    found: Column = F.col("_language")
    named = docs.withColumn("_language", predict(F.col(text)))
    return named.withColumns({lang: found["lang"], score: found["score"]}).drop("_language")
