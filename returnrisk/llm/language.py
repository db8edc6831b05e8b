"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import ship_with_tasks

ship_with_tasks(__name__)

UNKNOWN = "und"

# Bounds of the training sample: text pieces for each language and their length.
PIECES_PER_LANGUAGE = 2000
PIECE_CHARS = 192
PIECES_PER_TEXT = 4

UNITS = 8
# Texts are read in pieces of this many bytes, side by side; the state starts anew in each.
STEPS = 96
LANES = 2048
BATCH, ROUNDS, RATE = 256, 400, 0.01

# Letters, and a few signs such as fractions that has_letter sorts out.
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


@dataclass
class ByteNetwork:
    """Weights of one direction each way, and of the label at each byte.

    ``inputs[d]`` has a column of gate inputs for each byte value, ``states[d]``
    maps the previous state to the gates (update, reset, new), ``labels`` maps
    both states and a constant to one score for each language. Arrays have
    units in rows and texts in columns.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    states: list[np.ndarray]
    labels: np.ndarray

    @classmethod
    def new(cls, languages: list[str], units: int = UNITS, seed: int = 1) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        weights = lambda *shape: (draw.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        return cls(
            languages, [weights(3 * units, 256) for _ in "fb"], [weights(3 * units, units) for _ in "fb"],
            weights(len(languages), 2 * units + 1) * np.float32(0.1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, self.labels]

    def read(self, direction: int, codes: np.ndarray, visit: Callable[..., None]) -> None:
        """Read the bytes (steps x texts) in one direction.

        Calls ``visit(step, state, before, gates, new, kept)`` after each byte.
        The arrays are used again for the next byte.
        """
        matrix = self.states[direction]
        units = matrix.shape[1]
        given, kept = np.empty((2, len(matrix), codes.shape[1]), dtype=np.float32)
        before, state, new = np.zeros((3, units, codes.shape[1]), dtype=np.float32)
        gates = given[: 2 * units]
        for step in range(len(codes)) if direction == 0 else reversed(range(len(codes))):
            before, state = state, before
            np.take(self.inputs[direction], codes[step], axis=1, out=given, mode="clip")
            np.matmul(matrix, before, out=kept)
            gates += kept[: 2 * units]  # then the logistic function, by way of tanh
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.multiply(gates[units:], kept[2 * units :], out=new)
            new += given[2 * units :]
            np.tanh(new, out=new)
            np.subtract(before, new, out=state)
            state *= gates[:units]
            state += new
            visit(step, state, before, gates, new, kept[2 * units :])

    def label_bytes(self, codes: np.ndarray, visit: Callable[[int, np.ndarray], None], traces=None) -> None:
        """Call ``visit(step, shares)`` with the probability of each language at each byte."""
        units = self.states[0].shape[1]
        ahead = np.empty((len(codes), len(self.languages), codes.shape[1]), dtype=np.float32)

        def forward(step, state, *rest):
            np.matmul(self.labels[:, :units], state, out=ahead[step])
            if traces:
                traces[0].append((step, state.copy(), *[x.copy() for x in rest]))

        def backward(step, state, *rest):
            shares = self.labels[:, units : 2 * units] @ state
            shares += ahead[step]
            shares += self.labels[:, 2 * units :]
            shares -= shares.max(axis=0)
            np.exp(shares, out=shares)
            shares /= shares.sum(axis=0)
            if traces:
                traces[1].append((step, state.copy(), *[x.copy() for x in rest]))
            visit(step, shares)

        self.read(0, codes, forward)
        self.read(1, codes, backward)

    def gradients(self, codes: np.ndarray, truth: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over the real bytes, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        wrong = np.empty((len(codes), len(self.languages), len(truth)), dtype=np.float32)
        self.label_bytes(codes, wrong.__setitem__, traces)
        wrong[:, truth, np.arange(len(truth))] -= 1
        wrong *= (real / real.sum())[:, None, :]
        units = self.states[0].shape[1]
        to_labels = np.zeros_like(self.labels)
        to_labels[:, -1] = wrong.sum(axis=(0, 2))
        to_inputs, to_states = [], []
        for d, trace in enumerate(traces):
            own = slice(d * units, (d + 1) * units)
            to_state, to_given = np.zeros_like(self.states[d]), np.empty((3 * units, *codes.shape), dtype=np.float32)
            carried = np.zeros((units, len(truth)), dtype=np.float32)
            for step, state, before, gates, new, kept in reversed(trace):
                to_labels[:, own] += wrong[step] @ state.T
                carried += self.labels[:, own].T @ wrong[step]
                update, reset = gates[:units], gates[units:]
                by_new = carried * (1 - update) * (1 - new * new)
                by_update = carried * (before - new) * update * (1 - update)
                by_reset = by_new * kept * reset * (1 - reset)
                to_given[:, step] = np.concatenate([by_update, by_reset, by_new])
                by_kept = np.concatenate([by_update, by_reset, by_new * reset])
                to_state += by_kept @ before.T
                carried = carried * update + self.states[d].T @ by_kept
            seen = codes.ravel()
            to_inputs.append(np.stack([np.bincount(seen, row.ravel(), 256) for row in to_given]).astype(np.float32))
            to_states.append(to_state)
        return [*to_inputs, *to_states, to_labels]


def pieces(texts: list[bytes], steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of ``steps`` bytes: codes (pieces x steps), number of real bytes, and text number."""
    counts = np.array([-(-len(t) // steps) for t in texts], dtype=np.int64)
    padded = b"".join(t + bytes(-len(t) % steps) for t in texts)
    codes = np.frombuffer(padded, dtype=np.uint8).reshape(-1, steps)
    owner = np.repeat(np.arange(len(texts)), counts)
    real = np.full(len(codes), steps)
    ends = np.cumsum(counts)[counts > 0] - 1
    real[ends] -= np.array([-len(t) % steps for t in texts if t], dtype=np.int64)
    return codes, real, owner


def train(texts: list[str], languages: list[str], seed: int = 1, rounds: int = ROUNDS) -> ByteNetwork | None:
    """Fit a network to labelled texts with Adam; each language is drawn equally often. None without texts."""
    names = sorted(set(languages))
    if not names:
        return None
    network = ByteNetwork.new(names, seed=seed)
    codes, real, owner = pieces([t.encode() for t in texts])
    truth = np.array([names.index(x) for x in languages])[owner]
    members = [m for k in range(len(names)) if len(m := np.flatnonzero(truth == k))]
    draw = np.random.default_rng(seed)
    means = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    for n in range(1, rounds + 1):
        picked = np.concatenate([draw.choice(m, BATCH // len(members) + 1) for m in members])
        inside = (np.arange(codes.shape[1])[:, None] < real[picked]).astype(np.float32)
        rate = RATE * (1 - n / (rounds + 1))
        for w, g, (mean, square) in zip(
            network.weights, network.gradients(codes[picked].T, truth[picked], inside), means, strict=True
        ):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return network


def document_probabilities(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean over all bytes of each text of the probabilities at each byte (texts x languages)."""
    total = np.zeros((len(texts), len(network.languages)))
    codes, real, owner = pieces(texts)
    for i in range(0, len(codes), LANES):
        lanes, length = np.ascontiguousarray(codes[i : i + LANES].T), real[i : i + LANES]
        pooled = np.zeros((len(network.languages), len(length)), dtype=np.float32)

        def pool(step: int, shares: np.ndarray, pooled=pooled, length=length) -> None:
            pooled += shares * (step < length)

        network.label_bytes(lanes, pool)
        np.add.at(total, owner[i : i + LANES], pooled.T)
    return total / np.maximum(1, np.array([len(t) for t in texts]))[:, None]


def training_pieces(docs: DataFrame, text: str, lang: str, doc_id: str, per_language: int = PIECES_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` pieces (``piece``, ``lang``) of each language from hashed places of hashed rows."""
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return labelled.select(F.col(text).alias("piece"), F.col(lang).alias("lang"))
    draw = lambda salt: F.pmod(
        F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "_turn", F.lit(salt)), F.lit(1 << 20)
    )
    shares = [x for k, n in counts.items() for x in (k, min(1.0, per_language / n / PIECES_PER_TEXT))]
    share = F.element_at(F.create_map(*[F.lit(x) for x in shares]), F.col(lang))
    turns = labelled.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(PIECES_PER_TEXT))))
    start = 1 + F.floor(F.greatest(F.length(text) - PIECE_CHARS, F.lit(0)) * draw(2) / (1 << 20))
    return turns.where(draw(1) < share * (1 << 20)).select(
        F.substring(text, start.cast("int"), F.lit(PIECE_CHARS)).alias("piece"), F.col(lang).alias("lang")
    )


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over all bytes of the text.

    A null text, one without letters, or a missing network gives ``und`` with score 0.
    Columns of these names are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
            known = [i for i, t in enumerate(texts) if t and network and has_letter(t)]
            if known:
                shares = document_probabilities(network, [texts.iloc[i].encode("utf-8", "replace") for i in known])
                out.loc[known, "lang"] = np.array(network.languages, dtype=object)[shares.argmax(axis=1)]
                out.loc[known, "score"] = np.clip(shares.max(axis=1), 0, 1)
            yield out

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", label(F.col(text))).select(
        *kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
