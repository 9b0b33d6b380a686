"""Sample distinct segmentations of texts into the pieces of a SentencePiece model.

All segmentations of a text form a lattice.  With Gumbel noise on their log
probabilities, the k highest are k samples without replacement.  The search is
best-first, as in A*: the text's best segmentation splits the others into
regions by the first piece that differs, each region's noisy maximum is drawn
below that of its parent, and the region with the highest one is opened next.
So only the segmentations that come out are ever built.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table
from touchline.llm.tokens import tokenizer_file

SPACE = "▁"
#: A word with its spaces.  Longer runs are cut, which bounds the steps that a lattice takes.
UNITS = re.compile(f"{SPACE}{{0,16}}[^{SPACE}]{{1,64}}|{SPACE}{{1,16}}")
#: Places of words that a worker keeps between texts.
KEPT_PLACES = 1 << 20
#: Texts whose new words are looked up together, and ids that a worker gathers before it hands them on.
TOGETHER, GATHERED = 200, 1 << 20
RARE = -20.0


def units(text: str) -> list[str]:
    """The words of a text, whose spaces are marked and led by one more."""
    return UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []


@lru_cache(maxsize=4)
def processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class Lattice:
    """The pieces of a model with their weights, and the words met so far.

    A unigram model's scores are log probabilities.  A BPE model's are negative
    ranks, and rank r gets the weight 1 / (r + 2).  ``sharpness`` multiplies the
    logarithms.  Pieces don't reach over a word's leading space, nor over a cut in a
    run of more than 64 characters without a space.

    Each character of a known word is a place.  The pieces that can start there
    are its choices; they lie one after another in flat arrays.
    """

    def __init__(self, path: str, sharpness: float):
        model = processor(path)
        plain = [i for i in range(len(model)) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        ranked = all(x == int(x) for x in scores)
        weight = lambda x: sharpness * (-math.log(2 - x) if ranked else x)
        # A tree of the pieces' characters: (node, character) leads to a node, which may end a piece.
        tree: dict[int, int] = {}
        ends = {}
        for i, x in zip(plain, scores, strict=True):
            node = 0
            for char in model.id_to_piece(i):
                node = tree.setdefault(node << 21 | ord(char), len(tree) + 1)
            ends[node] = (i, weight(x))
        self.keys = np.array(sorted(tree))
        self.nodes = np.array([tree[x] for x in self.keys.tolist()])
        self.piece, self.weight = np.full(len(tree) + 1, -1), np.zeros(len(tree) + 1)
        for node, (i, x) in ends.items():
            self.piece[node], self.weight[node] = i, x
        self.bytes = np.array([model.piece_to_id(f"<0x{x:02X}>") for x in range(256)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: By place: its first choice, with the number of choices at the end.
        self.first = array("q", [0])
        #: By choice: place plus running sum of probabilities, probability, characters, and
        #: piece id (for a character that is spelt in several bytes, -1 minus its code point).
        self.sums, self.chance, self.size, self.ids = array("d"), array("d"), array("i"), array("i")

    def choices(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces that start at each character: place, characters, piece id and weight, in order.

        ``left`` is the number of characters up to the end of the word.
        """
        at, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        length = 0
        while len(at):
            key = node << 21 | codes[at + length]
            index = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            good = self.keys[index] == key
            at, node, length = at[good], self.nodes[index[good]], length + 1
            ends = self.piece[node] >= 0
            found.append((at[ends], np.full(ends.sum(), length), self.piece[node[ends]], self.weight[node[ends]]))
            if length == 1:
                alone = np.ones(len(codes), bool)
                alone[at[ends]] = False
                spelt = np.flatnonzero(alone)
                one = codes[spelt]
                found.append((spelt, np.ones_like(spelt), np.where(one < 128, self.bytes[one & 127], -1 - one), np.full(len(spelt), RARE)))
            more = left[at] > length
            at, node = at[more], node[more]
        place, size, piece, weight = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(place, kind="stable")
        return place[order], size[order], piece[order], weight[order]

    def learn(self, words: Iterable[str]) -> None:
        """Add the places of words that are new."""
        if len(self.first) > KEPT_PLACES:
            self.forget()
        new = [x for x in dict.fromkeys(words) if x not in self.known]
        if not new:
            return
        lengths = np.array([len(x) for x in new])
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(new).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        left = np.repeat(ends, lengths) - np.arange(len(codes))
        place, size, piece, weight = self.choices(codes, left)
        first = np.searchsorted(place, np.arange(len(codes) + 1))
        after = np.where(size == left[place], len(codes), place + size)
        # Sum over all ways to the word's end, for the last place of every word, the one before it, and so on.
        rest = np.zeros(len(codes) + 1)
        order = np.argsort(left[place], kind="stable")
        ranked, heads = place[order], np.argsort(left, kind="stable")
        starts = np.concatenate(([0], np.flatnonzero(np.diff(ranked)) + 1, [len(ranked)]))
        steps = np.searchsorted(left[heads], np.arange(1, left.max() + 2))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            these = order[starts[a]:starts[b]]
            rest[heads[a:b]] = np.logaddexp.reduceat(weight[these] + rest[after[these]], starts[a:b] - starts[a])
        chance = np.exp(weight + rest[after] - rest[place])
        total = np.concatenate(([0.0], np.cumsum(chance)))
        base = len(self.first) - 1
        sums = base + place + np.minimum(total[1:] - total[first[place]], 1)
        sums[first[1:] - 1] = base + np.arange(len(codes)) + 1
        self.first.frombytes((first[1:] + len(self.ids)).astype(np.int64).tobytes())
        for kept, values in ((self.sums, sums), (self.chance, chance), (self.size, size.astype(np.int32)), (self.ids, piece.astype(np.int32))):
            kept.frombytes(values.tobytes())
        self.known.update(zip(new, (base + ends - lengths).tolist(), strict=True))

    def places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The place of each character of a text's words, and where the words begin."""
        starts = list(map(self.known.get, words))
        if None in starts:
            self.learn(words)
            starts = list(map(self.known.get, words))
        starts = np.array(starts, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        return np.arange(lengths.sum()) + np.repeat(starts - begins, lengths), begins

    def spelt(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with the bytes of characters that have no piece."""
        if not len(pieces) or pieces.min() >= 0:
            return pieces
        spell = lambda x: [self.bytes[i] for i in chr(-1 - x).encode("utf-8", "replace")]
        return np.array([i for x in pieces.tolist() for i in ((x,) if x >= 0 else spell(x))], np.int32)

    def samples(self, text: str, k: int, random: np.random.Generator, words: list[str] | None = None) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``k`` distinct segmentations: ids, log probability and probability to be among the k.

        ``words`` are the text's ``units``, if they are known already.
        """
        places, begins = self.places(units(text) if words is None else words)
        closed = np.zeros(len(places) + 1, bool)
        closed[begins] = closed[-1] = True
        first, size, ids = np.frombuffer(self.first, np.int64), np.frombuffer(self.size, np.int32), np.frombuffer(self.ids, np.int32)
        sums, chance = np.frombuffer(self.sums), np.frombuffer(self.chance)

        def walk(at: int) -> np.ndarray:
            """Choices from a character to the end of the text, drawn in all words at once, piece by piece."""
            here = np.concatenate(([at], begins[begins > at])) if at < len(places) else begins[:0]
            drawn = np.full(len(places), -1)
            while len(here):
                place = places[here]
                sought = place + 1 - random.random(len(here))
                # A place has few choices, so halving them is less work than a search among all.
                choice, last = first[place], first[place + 1] - 1
                for _ in range(int((last - choice).max()).bit_length()):
                    middle = (choice + last) >> 1
                    beyond = sums[middle] < sought
                    choice, last = np.where(beyond, np.minimum(middle + 1, last), choice), np.where(beyond, last, middle)
                drawn[here] = choice
                here = here + size[choice]
                here = here[~closed[here]]
            return drawn[drawn >= 0]

        def opened(path: np.ndarray, begin: int, barred: frozenset, left: float, top: float) -> tuple:
            """The regions that part from ``path`` at ``begin`` or later, with their noisy maxima.

            ``left`` is the probability of the choices at ``begin`` that are not barred.
            """
            chances = chance[path]
            logs = np.concatenate(([0.0], np.cumsum(np.log(chances))))
            others = 1 - np.minimum(chances[begin:], 1)
            if barred:
                others[0] = left
            with np.errstate(divide="ignore"):
                mass = logs[begin:-1] + np.log(others)
            noisy = mass - np.log(np.exp(mass - top) + random.exponential(size=len(mass)))
            return np.where(others > 0, noisy, -np.inf), path, begin, barred, logs[-1]

        path = walk(0)
        regions = [opened(path, 0, frozenset(), 0.0, random.gumbel())]
        found = [(path, regions[0][4])]
        while True:
            best = max(regions, key=lambda x: x[0].max(initial=-np.inf))
            top = float(best[0].max(initial=-np.inf))
            if len(found) == k or top == -np.inf:
                break
            step = int(best[0].argmax())
            best[0][step] = -np.inf
            old, split = best[1], best[2] + step
            at = int(size[old[:split]].sum())
            barred = (best[3] if step == 0 else frozenset()) | {int(old[split])}
            choices = [i for i in range(first[places[at]], first[places[at] + 1]) if i not in barred]
            total = np.cumsum(chance[choices])
            new = min(int(np.searchsorted(total, random.random() * total[-1], "right")), len(choices) - 1)
            left = float(sum(chance[x] for i, x in enumerate(choices) if i != new))
            path = np.concatenate([old[:split], [choices[new]], walk(at + int(size[choices[new]]))])
            regions.append(opened(path, split, barred, left, top))
            found.append((path, regions[-1][4]))
        # ``top`` is now the best that was left out: what scored higher was included.
        return [(self.spelt(ids[path]), float(log), 1.0 if top == -np.inf else -math.expm1(-math.exp(min(log - top, 50))))
                for path, log in found]


@lru_cache(maxsize=4)
def lattice(path: str, sharpness: float) -> Lattice:
    return Lattice(path, sharpness)


def segmentations(docs: DataFrame, path: str, k: int = 2, sharpness: float = 1.0, seed: int = 1,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, sample, ids, log_prob, inclusion``: ``k`` distinct segmentations of each text.

    The seed, the id and the text fix the samples.  ``inclusion`` is the probability
    to be among the samples given the best that wasn't.  A text with fewer
    segmentations gives fewer rows, and an empty or null one gives one without ids.
    """

    names = ["doc_id", "sample", "ids", "log_prob", "inclusion"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, numbers, ids, logs, inclusions = zip(*rows, strict=True)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), lists,
                                           pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64())], names)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(path, sharpness)
        for batch in batches:
            rows, gathered = [], 0
            for i in range(batch.num_rows):
                if i % TOGETHER == 0:
                    texts = batch.column(1).slice(i, TOGETHER).to_pylist()
                    words = [units(x) for x in texts]
                    pieces.learn(chain.from_iterable(words))
                key, text = batch.column(0)[i].as_py(), texts[i % TOGETHER]
                random = np.random.default_rng([seed, (key or 0) & (2**63 - 1), zlib.crc32(text.encode("utf-8", "replace"))])
                for sample, found in enumerate(pieces.samples(text, k, random, words[i % TOGETHER]), 1):
                    rows.append((key, sample, *found))
                    gathered += len(found[0])
                if gathered > GATHERED:
                    yield batch_of(rows)
                    rows, gathered = [], 0
            if rows:
                yield batch_of(rows)

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        draw, "doc_id long, sample int, ids array<int>, log_prob double, inclusion double")


def decoded(ids: Column, path: str) -> Column:
    """The texts that lists of piece ids stand for."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        model = processor(path)
        return pd.Series([model.decode(x.tolist()) if x is not None else None for x in lists], dtype=object)

    return decode(ids)


def sampled_segmentations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Two distinct segmentations of each document, with a checksum of the text that each decodes to."""
    path = path or tokenizer_file("piece_bpe_32k.model")
    found = segmentations(table(spark, root, "documents"), path)
    return found.withColumn("decoded_crc32", F.crc32(decoded(F.col("ids"), path).cast("binary")))
