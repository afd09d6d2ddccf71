"""Identify the language of texts with a small recurrent network over bytes.

Two gated recurrent layers read each word of a text, one from either end, and
every byte is labelled with a probability per language from both.  A text's
probabilities are the mean over its bytes.  The network starts anew at each
word, so a word that was read before need not be read again.

It is trained on the driver by backpropagation through time, on the words of a
bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes that are read at once; longer words are read in parts.
SPAN = 32
#: Words read in one matrix product.
ROWS = 2048
#: Words that a worker remembers, and characters of a text that it splits at once.
REMEMBERED, SLICE = 1 << 17, 1 << 20


class GatedLayer:
    """Gated recurrent units over rows of bytes, with the gradients of their weights."""

    def __init__(self, units: int, rng: np.random.Generator):
        self.units = units
        self.weights = {"bytes": rng.normal(0, 0.3, (256, 3 * units)).astype("f4"),
                        "state": rng.normal(0, units ** -0.5, (units, 3 * units)).astype("f4")}

    def run(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step; ``steps`` is (time, row).  ``trace`` collects what :meth:`gradients` needs."""
        n, (time, rows) = self.units, steps.shape
        states, state = np.empty((time, rows, n), "f4"), np.zeros((rows, n), "f4")
        for t in range(time):
            read, held = self.weights["bytes"][steps[t]], state @ self.weights["state"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (read[:, :2 * n] + held[:, :2 * n]))
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(read[:, 2 * n:] + reset * held[:, 2 * n:])
            if trace is not None:
                trace.append((state, keep, reset, new, held[:, 2 * n:]))
            state = states[t] = new + keep * (state - new)
        return states

    def gradients(self, steps: np.ndarray, trace: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        carried = np.zeros_like(d_states[0])
        for t in reversed(range(len(steps))):
            state, keep, reset, new, held = trace[t]
            d = d_states[t] + carried
            d_new = d * (1 - keep) * (1 - new ** 2)
            d_keep = d * (state - new) * keep * (1 - keep)
            d_reset = d_new * held * reset * (1 - reset)
            np.add.at(grads["bytes"], steps[t], np.hstack([d_keep, d_reset, d_new]))
            d_held = np.hstack([d_keep, d_reset, d_new * reset])
            grads["state"] += state.T @ d_held
            carried = d * keep + d_held @ self.weights["state"].T
        return grads


class LanguageNetwork:
    """Probabilities per language for every byte of a word."""

    def __init__(self, languages: list[str], units: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = GatedLayer(units, rng), GatedLayer(units, rng)
        self.top = {"out": np.zeros((2 * units, len(languages)), "f4"), "bias": np.zeros(len(languages), "f4")}

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.top["out"] + self.top["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities (time, row, language)."""
        forth, back = self.layers
        return self._label(np.concatenate([forth.run(steps), back.run(steps[::-1])[::-1]], axis=2))

    def loss_and_gradients(self, steps: np.ndarray, answers: np.ndarray) -> tuple[float, list[dict[str, np.ndarray]]]:
        """Mean cross entropy over all bytes, and the gradients of both layers' and the top's weights."""
        (forth, back), n = self.layers, self.layers[0].units
        seen: tuple[list, list] = ([], [])
        states = np.concatenate([forth.run(steps, seen[0]), back.run(steps[::-1], seen[1])[::-1]], axis=2)
        labels, row = self._label(states), np.arange(steps.shape[1])
        loss = -float(np.log(labels[:, row, answers] + 1e-9).mean())
        labels[:, row, answers] -= 1
        labels /= steps.size
        d_states = labels @ self.top["out"].T
        top = {"out": np.tensordot(states, labels, axes=((0, 1), (0, 1))), "bias": labels.sum(axis=(0, 1))}
        return loss, [forth.gradients(steps, seen[0], d_states[..., :n]),
                      back.gradients(steps[::-1], seen[1], d_states[::-1, :, n:]), top]

    def train(self, words: list[bytes], answers: np.ndarray, weights: np.ndarray, steps: int = 1200, rows: int = 256,
              rate: float = 0.01, seed: int = 0) -> None:
        """Adam over batches of words of one length, drawn by weight."""
        rng = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in words])
        groups = []
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            table = np.frombuffer(b"".join(words[i] for i in own), "u1").reshape(-1, length).T
            groups.append((table, answers[own], weights[own] / weights[own].sum(), weights[own].sum() * length))
        share = np.array([g[3] for g in groups]) / sum(g[3] for g in groups)
        parts = [*(layer.weights for layer in self.layers), self.top]
        first, second = ([{k: np.zeros_like(v) for k, v in p.items()} for p in parts] for _ in range(2))
        for step in range(1, steps + 1):
            table, own, chance, _ = groups[rng.choice(len(groups), p=share)]
            drawn = rng.choice(len(own), rows, p=chance)
            _, grads = self.loss_and_gradients(table[:, drawn], own[drawn])
            pace = rate * (1 - step / (steps + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for part, grad, m, v in zip(parts, grads, first, second):
                for k in part:
                    m[k] += 0.1 * (grad[k] - m[k])
                    v[k] += 0.001 * (grad[k] ** 2 - v[k])
                    part[k] -= (pace * m[k] / (np.sqrt(v[k]) + 1e-8)).astype("f4")

    def read_words(self, words: Iterable[bytes]) -> np.ndarray:
        """Sum of each word's byte probabilities, (word, language)."""
        words = list(words)
        sums = np.zeros((len(words), len(self.languages)), "f4")
        parts: dict[int, list[tuple[int, bytes]]] = {}
        for i, word in enumerate(words):
            for at in range(0, len(word), SPAN):
                parts.setdefault(len(word[at:at + SPAN]), []).append((i, word[at:at + SPAN]))
        for length, own in parts.items():
            for at in range(0, len(own), ROWS):
                some = own[at:at + ROWS]
                table = np.frombuffer(b"".join(p for _, p in some), "u1").reshape(-1, length).T
                np.add.at(sums, [i for i, _ in some], self.label(table).sum(axis=0))
        return sums


class Reader:
    """Reads whole texts with a trained network and remembers the words it has met."""

    def __init__(self, network: LanguageNetwork):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.network.languages)), "f4")

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.forget()
        new = sorted(words - self.known.keys())
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sums = np.concatenate([self.sums, self.network.read_words(new)])

    def read(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and probability of each text, read a few at a time."""
        held: list[list[list[bytes]]] = []
        size = 0
        for text in texts:
            text = text or ""
            slices = [text[at:at + SLICE].encode("utf-8", "replace").split() for at in range(0, len(text), SLICE)]
            held.append(slices if any(map(str.isalpha, text)) else [])
            size += len(text)
            if size > SLICE:
                yield from self._pool(held)
                held, size = [], 0
        yield from self._pool(held)

    def _pool(self, held: list[list[list[bytes]]]) -> Iterator[tuple[str, float]]:
        words = {w for slices in held for own in slices for w in own}
        if not words <= self.known.keys():
            self.learn(words)
        for slices in held:
            total = sum((self.sums[[self.known[w] for w in own]].sum(axis=0, dtype="f8") for own in slices if own),
                        np.zeros(len(self.network.languages)))
            if total.sum() > 0:
                best = int(total.argmax())
                yield self.network.languages[best], min(1.0, float(total[best] / total.sum()))
            else:
                yield UNKNOWN, 0.0


def fit(rows: DataFrame, key: str, text: str, label: str, sample: int = 2000, vocabulary: int = 20_000) -> LanguageNetwork:
    """Train on each language's ``vocabulary`` most frequent words in about ``sample`` rows with text and label.

    Words longer than :data:`SPAN` bytes count by their parts, as they are read.

    A row is drawn if a hash of its ``key`` is small enough for that number, so
    the rows never meet in one place.  Languages weigh the same however many
    rows they have.  Only languages in the sample are learned; without labelled
    rows there are none, and every text is then of unknown language.
    """
    labelled = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, sample / max(labelled.count(), 1))
    drawn = (labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int(share * (1 << 32)))
             .select(F.col(label).alias("label"), F.col(text).alias("text")))
    words = (drawn.select("label", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
             .select("label", F.col("word").cast("binary").alias("word")))
    parts = words.select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.octet_length("word"), F.lit(SPAN)),
        lambda at: F.substring("word", at, F.lit(SPAN)))).alias("word")).groupBy("label", "word").count()
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("count"), "word"))
    words = parts.withColumn("place", place).where(F.col("place") <= vocabulary).orderBy("label", "place").collect()
    network = LanguageNetwork(sorted({w["label"] for w in words}))
    if words:
        answers = np.array([network.languages.index(w["label"]) for w in words])
        counts = np.array([w["count"] for w in words], dtype="f8")
        network.train([bytes(w["word"]) for w in words], answers,
                      counts / np.bincount(answers, counts)[answers])
    return network


def identify(text: Column, network: LanguageNetwork) -> Column:
    """Struct of ``lang``, a learned language, and ``score``, its probability from 0 to 1.

    Texts without a letter, and null, are ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(network)
        for texts in batches:
            yield pd.DataFrame(list(reader.read(texts)), columns=["lang", "score"])

    # Spark must not run the network once for each use of its result.
    return identified.asNondeterministic()(text)
