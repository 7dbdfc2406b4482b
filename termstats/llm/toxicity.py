"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word comes in as an embedding of its own (rare words
share one) joined with the mean embedding of its bytes, so that any script is read. Two gated
recurrent layers, one in each direction, give a state for every word; attention weighs the
states of a window, and a logistic output scores it. A text's score is that of its most toxic window. Windows begin at
every word, so that a passage counts the same wherever it stands in a text.

The network is trained here, in numpy, on a bounded sample of labelled documents. Of each
document it learns from the window whose words point most to toxic documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import Words, chunks, split_words, windows
from termstats.sources.tables import read_table

#: Labelled documents to learn from, at most so many of each label, and their longest text.
TRAINING_DOCUMENTS = 1_500
TRAINING_TEXT = 6_000

#: Words of a window, and how far apart the windows begin of which training picks some.
WINDOW, TRAINING_STRIDE = 32, 24

#: Windows that are scored at once; their states should fit into a core's cache.
BLOCK = 2048
WORD_SIZE, CHARACTER_SIZE, STATE_SIZE = 6, 6, 8
STEPS, BATCH, LEARNING_RATE, DECAY = 400, 128, 0.01, 0.01

#: A word has an embedding of its own if the labels of its documents differ from those of all
#: by so many standard deviations. The others share one, so that a few wrong labels cannot
#: teach the network the words of their documents.
MIN_EVIDENCE = 4.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _character_means(words: Words, which: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean character embedding of the chosen words."""
    start, size = words.start[which], words.end[which] - words.start[which]
    if not len(which):
        return np.zeros((0, table.shape[1]), dtype=np.float32)
    first = np.cumsum(size) - size
    at = np.arange(int(size.sum())) + np.repeat(start - first, size)
    return np.add.reduceat(table[words.data[at]], first, axis=0) / size[:, None]


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window to learn from, and its text. The last window may be shorter."""
    counts = words.counts
    made = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // TRAINING_STRIDE)), 0)
    text = np.repeat(np.arange(words.texts), made)
    number = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    return words.first[text] + TRAINING_STRIDE * number, text


@dataclass
class Network:
    """Weights by name, and the hashes of the words that have an embedding of their own."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding row of each word; the last one is for all rare words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def forward(self, left: np.ndarray, right: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores of windows whose words' inputs to the two layers' gates are given, time first."""
        w, size = self.weights, STATE_SIZE
        steps, rows = mask.shape
        states = np.zeros((steps, rows, 2 * size), dtype=np.float32)
        for side, inputs in enumerate((left, right)):
            recurrent, state = w["recurrent"][side], np.zeros((rows, size), dtype=np.float32)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                passed = state @ recurrent
                gates = _sigmoid(inputs[t, :, : 2 * size] + passed[:, : 2 * size])
                update, reset = gates[:, :size], gates[:, size:]
                new = np.tanh(inputs[t, :, 2 * size :] + reset * passed[:, 2 * size :])
                keep = 1 - mask[t][:, None] * (1 - update)
                if trace is not None:
                    trace.append((side, t, state, passed, update, reset, new, keep))
                state = keep * state + (1 - keep) * new
                states[t, :, side * size : (side + 1) * size] = state
        energy = states @ w["attention"] - 1e4 * (1 - mask)
        weight = np.exp(energy - energy.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if trace is not None:
            trace.append((states, weight, pooled))
        return _sigmoid(pooled @ w["output"] + w["bias"][0])

    def gradients(self, words: np.ndarray, characters: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the cross-entropy; ``words`` are embedding rows, time first."""
        w, size = self.weights, STATE_SIZE
        inputs = np.concatenate([w["words"][words], characters @ w["characters"]], axis=2)
        trace: list = []
        scores = self.forward(*(inputs @ w["input"][s] + w["gates"][s] for s in (0, 1)), mask, trace)
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        states, weight, pooled = trace.pop()
        error = ((scores - labels) / len(labels)).astype(np.float32)
        grad["output"], grad["bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["output"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_energy = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attention"] = np.einsum("tb,tbh->h", to_energy, states)
        to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * w["attention"]
        to_inputs, carried = np.zeros_like(inputs), [np.zeros((len(labels), size), dtype=np.float32) for _ in (0, 1)]
        for side, t, state, passed, update, reset, new, keep in reversed(trace):
            to_state = to_states[t, :, side * size : (side + 1) * size] + carried[side]
            to_new = to_state * (1 - keep) * (1 - new**2)
            to_update = to_state * (state - new) * mask[t][:, None] * update * (1 - update)
            to_reset = to_new * passed[:, 2 * size :] * reset * (1 - reset)
            to_passed = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            to_gates = np.concatenate([to_update, to_reset, to_new], axis=1)
            grad["recurrent"][side] += state.T @ to_passed
            grad["input"][side] += inputs[t].T @ to_gates
            grad["gates"][side] += to_gates.sum(axis=0)
            to_inputs[t] += to_gates @ w["input"][side].T
            carried[side] = to_state * keep + to_passed @ w["recurrent"][side].T
        np.add.at(grad["words"], words, to_inputs[:, :, :WORD_SIZE])
        grad["characters"] = np.einsum("tbc,tbd->cd", characters, to_inputs[:, :, WORD_SIZE:])
        return grad

    def score_texts(self, words: Words) -> np.ndarray:
        """Score of the most toxic window of each text; a text shorter than a window is one itself.

        What the gates get from a word is worked out once for each distinct word.
        """
        w, counts, out = self.weights, words.counts, np.zeros(words.texts)
        if not len(words.value):
            return out
        _, example, which = np.unique(words.value, return_index=True, return_inverse=True)
        means = _character_means(words, example, w["characters"])
        inputs = np.concatenate([w["words"][self.numbers(words.value[example])], means], axis=1)
        gates = [(inputs @ w["input"][s] + w["gates"][s]).astype(np.float32) for s in (0, 1)]
        short = np.flatnonzero((counts > 0) & (counts < WINDOW))
        for k in range(0, len(short), BLOCK):
            own = short[k : k + BLOCK]
            at = words.first[own] + np.arange(WINDOW)[:, None]
            mask = (at < words.first[own + 1]).astype(np.float32)
            rows = which[np.minimum(at, len(which) - 1)]
            out[own] = self.forward(gates[0][rows], gates[1][rows], mask)
        long = counts >= WINDOW
        if long.any():
            scores = self._slide(gates, which[np.repeat(long, counts)])
            end = np.cumsum(counts[long])
            bounds = np.stack([end - counts[long], end - WINDOW + 1], axis=1)  # no window reaches into the next text
            out[long] = np.maximum.reduceat(scores, bounds.ravel())[::2]
        return out

    def _slide(self, gates: list[np.ndarray], which: np.ndarray) -> np.ndarray:
        """Scores of the full windows that begin at each of the words ``which``, as ``forward`` gives them.

        Neighbouring windows read neighbouring words, so each step takes a slice of the gates'
        inputs. A gate is (1 + tanh(x / 2)) / 2, as one tanh is cheaper than an exponential and a
        division; the halves of x, and that of the reset gate, are put into the weights.
        """
        w, size = self.weights, STATE_SIZE
        inputs = [g * np.repeat(np.array([0.5, 0.5, 1], dtype=np.float32), size) for g in gates]
        heads = np.stack([w["attention"], w["output"]])
        layers = [np.concatenate([0.5 * w["recurrent"][s].T, heads[:, s * size : (s + 1) * size]]) for s in (0, 1)]
        out = np.zeros(len(which), dtype=np.float32)
        for k in range(0, len(which) - WINDOW + 1, BLOCK):
            part = which[k : k + BLOCK + WINDOW - 1]
            rows = len(part) - WINDOW + 1
            seen = np.zeros((WINDOW + 1, 2, rows), dtype=np.float32)  # energy and output of each word's state
            passed = np.empty((3 * size + 2, rows), dtype=np.float32)
            both, new = passed[: 2 * size], passed[2 * size : 3 * size]
            update, reset = both[:size], both[size:]
            for side, layer in enumerate(layers):
                own = np.ascontiguousarray(inputs[side][part].T)
                state = np.zeros((size, rows), dtype=np.float32)
                for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                    np.matmul(layer, state, out=passed)
                    seen[t - 1 if side == 0 else t + 1] += passed[3 * size :]  # of the word before
                    both += own[: 2 * size, t : t + rows]
                    np.tanh(both, out=both)
                    both += 1
                    new *= reset
                    new += own[2 * size :, t : t + rows]
                    np.tanh(new, out=new)
                    update *= 0.5
                    state -= new
                    state *= update
                    state += new
                seen[t] += layer[3 * size :] @ state
            seen = seen[:WINDOW]
            weight = np.exp(seen[:, 0] - seen[:, 0].max(axis=0))
            out[k : k + rows] = _sigmoid((weight * seen[:, 1]).sum(axis=0) / weight.sum(axis=0) + w["bias"][0])
        return out


def _leanings(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that tell toxic documents from others, and how surely (negative: those of others).

    The measure is the signed root of the likelihood ratio: near a standard deviation.
    """
    text = np.repeat(np.arange(words.texts), words.counts)
    order = np.lexsort((text, words.value))
    value, text = words.value[order], text[order]
    once = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))
    hashes, which = np.unique(value[once], return_inverse=True)
    all_, toxic, rate = np.bincount(which), np.bincount(which, weights=labels[text[once]]), labels.mean()
    share = np.clip(toxic / all_, 1e-9, 1 - 1e-9)
    ratio = toxic * np.log(share / rate) + (all_ - toxic) * np.log((1 - share) / (1 - rate))
    evidence = np.sign(share - rate) * np.sqrt(2 * np.maximum(ratio, 0))
    told = np.flatnonzero(np.abs(evidence) >= min(MIN_EVIDENCE, np.abs(evidence).max()))
    return hashes[told], evidence[told]


def _one_of_copies(texts: pa.Array) -> np.ndarray:
    """One text of each group of near copies: those whose least 5-word hash is the same."""
    hashes, _, bounds = windows(split_words(texts, lower=True, bare=True), 5, whole_if_shorter=True)
    some = np.flatnonzero(np.diff(bounds))
    return some[np.sort(np.unique(np.minimum.reduceat(hashes, bounds[:-1][some]), return_index=True)[1])] if len(some) else some


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Network | None:
    """Train on texts with labels 0 and 1; nothing if one of the two is missing."""
    single = _one_of_copies(texts)
    texts, labels = texts.take(pa.array(single)), labels[single]
    words = split_words(texts, lower=True, bare=True)
    labels = labels.astype(np.float64)
    if not len(words.value) or labels.min() == labels.max():
        return None
    random = np.random.default_rng(seed)
    vocabulary, evidence = _leanings(words, labels)

    def start(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    inputs, size = WORD_SIZE + CHARACTER_SIZE, STATE_SIZE
    network = Network(
        vocabulary,
        {
            "words": start(len(vocabulary) + 1, WORD_SIZE, scale=0.1),
            "characters": start(256, CHARACTER_SIZE, scale=0.3),
            "input": start(2, inputs, 3 * size, scale=0.4),
            "gates": np.zeros((2, 3 * size), dtype=np.float32),
            "recurrent": start(2, size, 3 * size, scale=0.3),
            "attention": start(2 * size, scale=0.3),
            "output": start(2 * size, scale=0.3),
            "bias": np.zeros(1, dtype=np.float32),
        },
    )
    network.weights["words"][:-1, 0] = np.sign(evidence) * np.log1p(np.abs(evidence) / MIN_EVIDENCE)
    network.weights["words"][-1, 0] = 0

    begin, text = _windows(words)
    rows = network.numbers(words.value)
    leaning = np.concatenate([[0], np.cumsum(np.maximum(np.append(evidence, 0)[rows], 0))])
    strength = leaning[np.minimum(begin + WINDOW, words.first[text + 1])] - leaning[begin]
    order = np.lexsort((-strength, text))
    best = order[np.append(True, np.diff(text[order]) > 0)]
    other = random.permutation(len(begin))[: len(best)]
    other = other[labels[text[other]] == 0]  # any window of a document that is not toxic
    chosen = np.concatenate([best, other])
    at = begin[chosen] + np.arange(WINDOW)[:, None]
    mask = (at < words.first[text[chosen] + 1]).astype(np.float32)
    at = np.minimum(at, len(words.value) - 1)
    _, used, spelled = np.unique(words.value[at], return_index=True, return_inverse=True)
    used, each = at.ravel()[used], np.eye(256, dtype=np.float32)
    parts = [_character_means(words, used[k : k + 2_000], each).astype(np.float32) for k in range(0, len(used), 2_000)]
    characters = np.concatenate(parts)
    spelled = spelled.reshape(at.shape)
    target = labels[text[chosen]]

    moments = {n: (np.zeros_like(v), np.zeros_like(v)) for n, v in network.weights.items()}
    for step in range(1, STEPS + 1):
        own = random.integers(0, len(chosen), BATCH)
        grad = network.gradients(rows[at[:, own]], characters[spelled[:, own]], mask[:, own], target[own])
        for name, (first, second) in moments.items():
            first += 0.1 * (grad[name] - first)
            second += 0.001 * (grad[name] ** 2 - second)
            rate = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            change = rate * first / (np.sqrt(second) + 1e-8) + DECAY * LEARNING_RATE * network.weights[name]
            network.weights[name] -= change.astype(np.float32)
    return network


def training_sample(labelled: DataFrame) -> pa.Table:
    """A bounded sample of ``labelled (doc_id, text, toxic)``, the same in every run."""
    labelled = labelled.where(
        f"doc_id IS NOT NULL AND toxic IN (0, 1) AND text IS NOT NULL AND length(text) <= {TRAINING_TEXT}"
    )
    chosen = [
        labelled.where(F.col("toxic") == label)
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
        for label in (0, 1)
    ]
    return (
        labelled.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id", "left_semi")
        .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: Network = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"), lower=True, bare=True)
                scores = pa.array(network.score_texts(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score each text between 0 and 1; higher means that a toxic label is likelier.

    ``documents`` has ``doc_id`` and ``text``, ``labelled`` also ``toxic`` (0 or 1); other
    columns are ignored. Returns ``doc_id, score``. A null text, or one without a letter or
    digit, scores 0, and so does every text if one of the two labels is missing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = training_sample(labelled)
    network = train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy()) if len(sample) else None
    if network is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    return documents.mapInArrow(_score(documents.sparkSession.sparkContext.broadcast(network)), "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document of a folder of tables; a third of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    return score_toxicity(documents, documents.where(~held_out).join(labels, "doc_id")).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
