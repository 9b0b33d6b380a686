"""Score texts for toxicity with a small recurrent network, trained in numpy.

The network reads a window of words in both directions with gated recurrent
units and pools their states by attention.  A word's input is its own vector,
if the training texts made it known, plus the mean of its characters' vectors.
A text's score is the highest of its overlapping windows, so one insult in a
long text counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table
from touchline.llm.windows import run_sums, run_symbols, word_edges

GAPS = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])
WINDOW, STRIDE, TOGETHER = 48, 36, 512
UNITS, WORDS, LETTERS = 8, 8, 4
#: Labelled texts to learn from, and the most bytes of one: together, what the driver holds at most.
LABELLED, LONGEST_LABELLED = 10_000, 1 << 15
#: White space, punctuation and signs beyond ASCII.
SEPARATORS = re.compile(r"[^\w\x00-\x7f]")
#: Runs of more bytes are cut into pieces, and known words of at least so many bytes are sought inside.
LONG_RUN, PIECE, SOUGHT = 64, 32, range(4, 25)
SLICE = 1 << 20
#: Four small whole numbers for each byte, packed so that one sum adds them all.
LETTER_VECTORS = np.random.default_rng(7).integers(0, 256, (256, LETTERS)).astype(np.uint16).view(np.uint64)[:, 0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In single precision, exp overflows to infinity far below zero, which gives 0 as it should."""
    with np.errstate(over="ignore"):
        x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


def plain_slices(text: str) -> Iterator[np.ndarray]:
    """Bytes of a text in lower case with ASCII separators, in slices of bounded size cut at spaces."""
    at = 0
    while at < len(text):
        end = at + SLICE
        if end < len(text):
            end = max(text.rfind(" ", at, end), at) or end
            end = at + SLICE if end == at else end
        yield np.frombuffer(SEPARATORS.sub(" ", text[at:end].lower()).encode("utf-8", "replace"), np.uint8)
        at = end


def words_of(raw: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word.

    A long unbroken run, as in scripts without spaces, gives pieces of bounded
    length, and where ``known`` is given, the known words inside it as well.
    """
    starts, ends = word_edges(raw, GAPS)
    long = ends - starts > LONG_RUN
    if not long.any():
        return run_symbols(raw, starts, ends), starts, ends
    begins, stops = [starts[~long]], [ends[~long]]
    for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
        at = np.arange(start, end, PIECE)
        begins.append(at)
        stops.append(np.minimum(at + PIECE, end))
        for length in SOUGHT if known is not None else ():
            at = np.arange(start, end - length + 1)
            at = at[np.isin(run_symbols(raw[start:end], at - start, at - start + length), known)]
            begins.append(at)
            stops.append(at + length)
    starts, ends = np.concatenate(begins), np.concatenate(stops)
    order = np.lexsort((ends, starts))
    starts, ends = starts[order], ends[order]
    return run_symbols(raw, starts, ends), starts, ends


class Texts:
    """Words of many texts in flat arrays, and the overlapping windows that they make."""

    def __init__(self, network: Network, texts: list[str]):
        found = [network.features(x) for x in texts]
        lengths = np.array([len(x[0]) for x in found])
        count = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
        self.owner = np.repeat(np.arange(len(texts)), count)
        first = (np.arange(len(self.owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
        self.left = lengths[self.owner] - first
        self.start = first + (np.cumsum(lengths) - lengths)[self.owner]
        self.words = np.concatenate([*[x[0] for x in found], np.zeros(1, np.int32)])
        self.letters = np.vstack([*[x[1] for x in found], np.zeros((1, LETTERS), np.float32)])

    def windows(self, some: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, letters and filled places of some windows; only these are built."""
        place = np.arange(WINDOW)[:, None]
        filled = place < self.left[some]
        at = np.where(filled, place + self.start[some], len(self.words) - 1)
        return self.words[at], self.letters[at], filled

    def logits(self, network: Network) -> np.ndarray:
        return np.concatenate([network.forward(*self.windows(slice(i, i + TOGETHER))) for i in range(0, len(self.owner), TOGETHER)])


class Network:
    """Weights as one dictionary of arrays; index 0 of ``word`` stands for unknown words."""

    def __init__(self, known: np.ndarray, lean: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        size = WORDS + LETTERS
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.known = known
        self.weights = {
            "word": random.normal(0, 0.1, (len(known) + 1, WORDS)).astype(np.float32),
            "input": draw(2, size, 3 * UNITS), "state": draw(2, UNITS, 3 * UNITS), "bias": np.zeros((2, 1, 3 * UNITS), np.float32),
            "look": draw(2 * UNITS, 1)[:, 0], "out": draw(2 * UNITS, 1)[:, 0], "base": np.zeros(1, np.float32),
        }
        self.weights["word"][1:, 0] = lean

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Number and mean letter vector of each word of a text."""
        numbers, letters = [np.zeros(0, np.int32)], [np.zeros((0, LETTERS), np.float32)]
        for raw in plain_slices(text):
            found, starts, ends = words_of(raw, self.known)
            if not len(found):
                continue
            spot = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            sums = np.ascontiguousarray(run_sums(LETTER_VECTORS[raw], starts, ends)).view(np.uint16).reshape(-1, LETTERS)
            numbers.append(np.where(self.known[spot] == found, spot + 1, 0).astype(np.int32))
            letters.append(sums / (ends - starts)[:, None].astype(np.float32) / 64 - 2)
        return np.concatenate(numbers), np.vstack(letters).astype(np.float32)

    def forward(self, words: np.ndarray, letters: np.ndarray, filled: np.ndarray, keep: bool = False):
        """Logits of windows: ``words`` (steps, n), ``letters`` (steps, n, LETTERS), ``filled`` (steps, n)."""
        w = self.weights
        given = np.concatenate((w["word"][words], letters), 2)
        both = np.stack((given, given[::-1]), 1)
        gates = both @ w["input"] + w["bias"]
        # A gap keeps the state: its update gate is shut.
        empty = ~np.stack((filled, filled[::-1]), 1)
        gates[..., :UNITS][empty] = 30
        state = np.zeros((2, words.shape[1], UNITS), np.float32)
        states, kept = [], []
        for step in range(len(words)):
            own = state @ w["state"]
            two = sigmoid(gates[step][..., :2 * UNITS] + own[..., :2 * UNITS])
            hold, reset = two[..., :UNITS], two[..., UNITS:]
            fresh = 2 * sigmoid(2 * (gates[step][..., 2 * UNITS:] + reset * own[..., 2 * UNITS:])) - 1
            if keep:
                kept.append((state, hold, reset, fresh, own[..., 2 * UNITS:]))
            state = fresh + hold * (state - fresh)
            states.append(state)
        states = np.stack(states)
        seen = np.concatenate((states[:, 0], states[::-1, 1]), 2)
        look = np.where(filled, seen @ w["look"], -1e9)
        share = np.exp(look - look.max(0)) * filled
        share /= np.maximum(share.sum(0), 1e-9)
        pooled = (share[..., None] * seen).sum(0)
        logits = pooled @ w["out"] + w["base"]
        return (logits, both, empty, kept, seen, share, pooled) if keep else logits

    def gradients(self, words, letters, filled, wanted, weight) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss for one batch of windows."""
        w = self.weights
        logits, both, empty, kept, seen, share, pooled = self.forward(words, letters, filled, True)
        error = ((sigmoid(logits) - wanted) * weight / weight.sum()).astype(np.float32)
        grads = {"out": pooled.T @ error, "base": np.array([error.sum()], np.float32)}
        d_pooled = error[:, None] * w["out"]
        d_share = (seen * d_pooled).sum(2)
        d_look = share * (d_share - (share * d_share).sum(0))
        grads["look"] = np.einsum("tnh,tn->h", seen, d_look)
        d_seen = share[..., None] * d_pooled + d_look[..., None] * w["look"]
        d_states = np.stack((d_seen[..., :UNITS], d_seen[::-1, :, UNITS:]), 1)
        d_gates, d_own = np.zeros((len(words), *kept[0][0].shape[:2], 3 * UNITS), np.float32), 0
        d_state, grads["state"] = np.zeros_like(kept[0][0]), np.zeros_like(w["state"])
        for step in range(len(words) - 1, -1, -1):
            before, hold, reset, fresh, own = kept[step]
            d_state = d_state + d_states[step]
            d_fresh = d_state * (1 - hold) * (1 - fresh**2)
            d_hold = d_state * (before - fresh) * hold * (1 - hold)
            d_reset = d_fresh * own * reset * (1 - reset)
            d_gates[step] = np.concatenate((d_hold, d_reset, d_fresh), 2)
            d_own = np.concatenate((d_hold, d_reset, d_fresh * reset), 2)
            grads["state"] += before.transpose(0, 2, 1) @ d_own
            d_state = d_state * hold + d_own @ w["state"].transpose(0, 2, 1)
        d_gates[empty] = 0
        grads["bias"] = d_gates.sum((0, 2))[:, None]
        grads["input"] = np.einsum("tdni,tdno->dio", both, d_gates, optimize=True)
        d_both = d_gates @ w["input"].transpose(0, 2, 1)
        d_given = d_both[:, 0] + d_both[::-1, 1]
        grads["word"] = np.zeros_like(w["word"])
        np.add.at(grads["word"], words.ravel(), d_given[..., :WORDS].reshape(-1, WORDS))
        return grads

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text; an empty text is one empty window."""
        out = np.zeros(len(texts))
        start = held = 0
        for i, text in enumerate([*texts, None]):
            if i == len(texts) or held > 300_000:
                if i > start:
                    some = Texts(self, texts[start:i])
                    np.maximum.at(out, some.owner + start, sigmoid(some.logits(self).astype(np.float64)))
                start, held = i, 0
            held += len(text or "")
        return out


def vocabulary(texts: list[str], labels: np.ndarray, most: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that at least three texts share, and how each leans to label 1."""
    sets = [np.unique(np.concatenate([np.zeros(0, np.uint64), *[words_of(y)[0] for y in plain_slices(x)]])) for x in texts]
    words, which = np.unique(np.concatenate([*sets, np.zeros(1, np.uint64)]), return_inverse=True)
    label = np.append(np.repeat(labels, [len(x) for x in sets]), 0)
    toxic = np.bincount(which, label, len(words))
    clean = np.bincount(which, 1 - label, len(words))
    lean = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    weight = np.abs(lean) * np.sqrt(toxic + clean)
    chosen = np.flatnonzero(toxic + clean >= 3)
    chosen = np.sort(chosen[np.argsort(-weight[chosen], kind="stable")[:most]])
    return (words[chosen], lean[chosen]) if len(chosen) else (words[:1], np.zeros(1))


def train(texts: list[str], labels: list[int], rounds: int = 3, seed: int = 3) -> Network:
    """Fit a network to texts labelled 0 or 1.

    Only a text's label is known, not which window earns it.  So each round takes
    a toxic text's highest window, and a clean text's highest and one other.
    """
    labels = np.array(labels, np.float32)
    known, lean = vocabulary(texts, labels)
    network, random = Network(known, lean / 2, seed), np.random.default_rng(seed)
    if not len(texts):
        return network
    corpus = Texts(network, texts)
    owner, weights = corpus.owner, network.weights
    steps = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    score, t = np.concatenate([weights["word"][corpus.windows(slice(i, i + TOGETHER))[0], 0].sum(0) for i in range(0, len(owner), TOGETHER)]), 0
    for _ in range(rounds):
        order = np.lexsort((-score, owner))
        top = order[np.concatenate(([True], owner[order][1:] != owner[order][:-1]))]
        some = random.permutation(np.flatnonzero(labels[owner] == 0))[:len(texts)]
        chosen = np.concatenate((top, top[labels[owner[top]] == 1], some))
        for _ in range(2):
            for batch in np.array_split(random.permutation(chosen), max(1, len(chosen) // 64)):
                wanted = labels[owner[batch]]
                grads = network.gradients(*corpus.windows(batch), wanted, 1 + wanted)
                t += 1
                for name, grad in grads.items():
                    mean, square = steps[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    weights[name] -= 0.01 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
        score = corpus.logits(network)
    return network


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = LABELLED, longest: int = LONGEST_LABELLED) -> tuple[list[str], list[int]]:
    """At most ``most`` labelled texts to learn from, chosen by a hash of the id.

    Of these, texts of more than ``longest`` bytes are left out, so the sample's size is bounded.

    Every fifth id, by ``held_out``, is left for measuring accuracy.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(labels, "doc_id").where(F.octet_length("text") <= longest).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return [x["text"] for x in rows], [x["toxic"] for x in rows]


def held_out(key: Column) -> Column:
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "utf-8")) % 5 == 0, F.lit(False))


def toxicity(text: Column, network: Network) -> Column:
    """Each text's score from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(texts.tolist()))

    return score(F.coalesce(text.cast("string"), F.lit("")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each document, by a network trained on the labelled ones that aren't held out."""
    docs = table(spark, root, "documents")
    network = train(*labelled_texts(docs, table(spark, root, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
