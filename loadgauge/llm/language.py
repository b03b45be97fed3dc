"""Language of texts by a linear-chain conditional random field over words.

Every word gets a score per language from its letters (n-grams up to four,
which at a word's ends are its affixes) and from the lexicon of training
words.  Learned transitions say how likely the language changes from one word
to the next, and forward-backward gives each word's language probabilities in
context, so texts that switch language are labelled part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# UTF-8 bytes of ASCII characters that are no letters, as blanks.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
NGRAMS = 4
BUCKETS = 1 << 18
UNKNOWN = "und"
# Bounds of the training sample: texts per language, characters of a text.
TEXTS_PER_LANGUAGE = 400
LONGEST_TEXT = 20_000
SEQUENCE = 48
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 400_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8; none for texts without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return []
    return text.lower().encode("utf-8", "replace").translate(LETTERS).split()


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all ``words`` in a row, and where each word's begin.

    A word stands between two marks; its features are all n-grams of that
    string (of bytes) and the whole word.
    """
    codes = np.frombuffer(b"\x01" + b"\x02\x01".join(words) + b"\x02", dtype=np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    ends = np.cumsum(lengths)
    starts = ends - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    left = ends[owner] - np.arange(len(codes))
    rolling = np.zeros(len(codes), dtype=np.uint64)
    found, owners = [], []
    for n in range(NGRAMS):
        rolling[:len(codes) - n] = (rolling[:len(codes) - n] ^ codes[n:]) * _ODD[n]
        whole = left > n
        found.append(rolling[whole] + np.uint64(n))
        owners.append(owner[whole])
    power = np.multiply.accumulate(np.full(int(lengths.max()), _ODD[0]))
    found.append(np.add.reduceat(codes * power[np.arange(len(codes)) - starts[owner]], starts) ^ _ODD[1])
    owners.append(np.arange(len(words)))
    mixed, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD[2]
    return (mixed >> np.uint64(46)).astype(np.int64)[order], np.searchsorted(owner[order], np.arange(len(words)))


class Model:
    """Feature weights, transitions and the languages' names."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((BUCKETS, len(labels)), dtype=np.float32)
        self.moves = np.eye(len(labels), dtype=np.float32)

    def scores(self, words: list[bytes]) -> np.ndarray:
        found, starts = features(words)
        sums = np.add.reduceat(self.weights[found], starts, axis=0)
        return sums / np.sqrt(np.diff(np.append(starts, len(found))))[:, None].astype(np.float32)

    @staticmethod
    def likelihoods(scores: np.ndarray) -> np.ndarray:
        return np.exp(scores - scores.max(axis=1, keepdims=True)) + np.float32(1e-12)

    def passes(self, local: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward values of each word, scaled per word.

        ``local`` has the likelihoods of each word by itself.  Sequences lie
        in it one after another and are given longest first; step t treats
        word t of every sequence that has one.
        """
        moves = np.exp(self.moves - self.moves.max())
        ahead, behind = np.empty_like(local), np.ones_like(local)
        active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")
        state = None
        for t, n in enumerate(active):
            at = starts[:n] + t
            state = local[at] if t == 0 else state[:n] @ moves * local[at]
            state /= state.sum(axis=1, keepdims=True)
            ahead[at] = state
        for t in range(len(active) - 2, -1, -1):
            n = active[t + 1]
            after = starts[:n] + t + 1
            state = (behind[after] * local[after]) @ moves.T
            behind[after - 1] = state / state.sum(axis=1, keepdims=True)
        return ahead, behind

    def posteriors(self, local: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Language probabilities of each word in its sequence."""
        return shares(np.multiply(*self.passes(local, starts, lengths)))

    def expected_moves(self, local: np.ndarray, ahead: np.ndarray, behind: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """How often each language is expected to follow each; ``inner`` are the words with one before them."""
        pairs = ahead[inner - 1][:, :, None] * np.exp(self.moves - self.moves.max()) * (local * behind)[inner][:, None, :]
        return (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def shares(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)


def _sequences(texts: list[list[bytes]], labels: np.ndarray, rng: np.random.Generator):
    """Training sequences; a third switch to a piece of another text half way."""
    pieces = [(text[i:i + SEQUENCE], label) for text, label in zip(texts, labels) for i in range(0, len(text), SEQUENCE)]
    rng.shuffle(pieces)
    out = []
    for i, (piece, label) in enumerate(pieces):
        truth = [label] * len(piece)
        if i % 3 == 0 and i:
            half, (other, switched) = len(piece) // 2, pieces[i - 1]
            piece = piece[:half] + other[half:]
            truth = [label] * half + [switched] * (len(piece) - half)
        if piece:
            out.append((piece, truth))
    return out


def train(texts: list[str], languages: list[str], epochs: int = 3, seed: int = 7) -> Model:
    """Maximise the likelihood of the words' languages by adaptive gradient steps."""
    model = Model(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    labels = np.searchsorted(model.labels, languages)
    split = [split_words(t) for t in texts]
    size = len(model.labels)
    seen, seen_moves = np.full((BUCKETS, size), 1e-2, np.float32), np.full((size, size), 1.0, np.float32)
    for _ in range(epochs):
        sequences = _sequences(split, labels, rng)
        for at in range(0, len(sequences), 256):
            batch = sorted(sequences[at:at + 256], key=lambda s: -len(s[0]))
            lengths = np.array([len(s[0]) for s in batch])
            starts = np.cumsum(lengths) - lengths
            truth = np.concatenate([s[1] for s in batch])
            found, begins = features([w for s in batch for w in s[0]])
            counts = np.diff(np.append(begins, len(found)))
            scale = 1 / np.sqrt(counts)
            scores = np.add.reduceat(model.weights[found], begins, axis=0) * scale[:, None].astype(np.float32)
            local = model.likelihoods(scores)
            ahead, behind = model.passes(local, starts, lengths)
            # Gradient of the log likelihood: what is true less what is expected.
            miss = -shares(ahead * behind)
            miss[np.arange(len(truth)), truth] += 1
            spread = np.repeat(miss * scale[:, None], counts, axis=0)
            step = np.stack([np.bincount(found, spread[:, k], BUCKETS) for k in range(size)], axis=1) / len(batch)
            seen += step ** 2
            model.weights += (0.5 * step / np.sqrt(seen)).astype(np.float32)
            inner = np.ones(len(truth), bool)
            inner[starts] = False
            inner = np.flatnonzero(inner)
            true_moves = np.zeros((size, size))
            np.add.at(true_moves, (truth[inner - 1], truth[inner]), 1)
            step = (true_moves - model.expected_moves(local, ahead, behind, inner)) / len(batch)
            seen_moves += step ** 2
            model.moves += (0.3 * step / np.sqrt(seen_moves)).astype(np.float32)
    return model


def fit(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE, longest: int = LONGEST_TEXT, seed: int = 7) -> Model | None:
    """Train on about ``texts`` texts of each language in ``labelled`` (text, lang).

    The sample, which alone reaches the driver, is drawn evenly from all rows
    with a language and a text.  Of a text with more than ``longest``
    characters it has a stretch of that length from anywhere in it.  Without
    any such row there is no model (None).
    """
    spare = F.length("text") - longest
    stretch = F.when(spare > 0, F.substring("text", F.pmod(F.xxhash64("text"), spare + 1).cast("int") + 1, F.lit(longest))).otherwise(F.col("text"))
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(stretch.alias("text"), "lang")
    shares = {r.lang: min(1.0, texts / r["count"]) for r in usable.groupBy("lang").count().collect()}
    if not shares:
        return None
    rows = usable.sampleBy("lang", shares, seed).collect()
    return train([r.text for r in rows], [r.lang for r in rows], seed=seed) if rows else None


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Labeller:
    """Labels texts; remembers the likelihoods of words it has met."""

    def __init__(self, model: Model):
        self.model, self.numbers = model, Numbers()
        self.known = np.empty((0, len(model.labels)), np.float32)

    def _likelihoods(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > CACHED_WORDS:
            self.numbers, self.known = Numbers(), self.known[:0]
        rows = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(islice(self.numbers, len(self.known), None))
        self.known = np.concatenate([self.known, *(
            self.model.likelihoods(self.model.scores(new[i:i + 20_000])) for i in range(0, len(new), 20_000))])
        return self.known[rows]

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i]))
        while order:
            group, words, lengths = [], [], []
            while order and len(words) < WORDS_AT_ONCE:
                own = split_words(texts[order[-1]])
                if own:
                    group.append(order[-1])
                    words += own
                    lengths.append(len(own))
                order.pop()
            if not group:
                break
            sizes = np.array(lengths)
            starts = np.cumsum(sizes) - sizes
            longest = np.argsort(-sizes, kind="stable")
            posterior = self.model.posteriors(self._likelihoods(words), starts[longest], sizes[longest])
            share = np.add.reduceat(posterior, starts, axis=0) / sizes[:, None]
            for i, best, score in zip(group, share.argmax(axis=1), share.max(axis=1)):
                out[i] = (self.model.labels[best], min(1.0, float(score)))
        return out


def label_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``.

    The language is the one with the largest mean probability over the whole
    text's words, and ``score`` that mean.  Null texts and texts without a
    letter are ``und`` with score 0, as is everything without a model.
    Columns of ``docs`` with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        for texts in batches:
            yield pd.DataFrame(labeller.label(texts.tolist()), columns=["lang_pred", "score"])

    return docs.select(*kept, label(F.col("text")).alias("_label")).select(*kept, "_label.*")
