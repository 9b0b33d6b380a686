"""Token ids and counts of whole texts from a tokenizer file.

Most words of a corpus occur many times, so each task encodes a word once.
Texts are cut before a space that a non-space follows.  Tokenizers whose split
pattern lets no token cross such a place give the same ids for the parts as for
the whole; both kinds used here, byte-level and word-end BPE, are of that sort.
Where a tokenizer ends words of letters at every ASCII sign, they are cut there too.
"""

from __future__ import annotations

import os
from array import array
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import table

#: White space as UTF-8, by the number of bytes.
BLANKS = [[int.from_bytes(y) for x in range(0x3001) if chr(x).isspace() and len(y := chr(x).encode()) == n] for n in (1, 2, 3)]
#: Bytes of ASCII, Latin and Cyrillic letters, and characters among them that are no letters or become two in lower case.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0xC0), *range(0xC3, 0xC9), 0xD0, 0xD1]] = True
NO_LETTERS = [int.from_bytes(x.encode()) for x in "\u00d7\u00f7\u0130"]
KEPT_WORDS = 500_000
_encoders: dict[str, Encoder] = {}


class Encoder:
    """A tokenizer with the ids of the words that it has met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [x.content for x in added.values()]
        plain = [(i, x.content) for i, x in added.items() if x.special and not (x.lstrip or x.rstrip or x.single_word)]
        self.mark = plain[0] if plain and not any(x.lstrip or x.rstrip for x in added.values()) else None
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.edge = self._edges()
        self.forget()

    def _edges(self) -> np.ndarray | None:
        """By id, whether it ends a word (or begins one with a space); None if words of letters may go on after them."""
        split = self.tokenizer.pre_tokenizer
        if self.mark is None or split is None or any(x[0].isalpha() for x in self.added) or any(
                split.pre_tokenize_str(f"ab{x}c")[0][0] != "ab" for x in map(chr, range(128)) if not x.isalpha()):
            return None
        vocabulary = self.tokenizer.get_vocab()
        edge = np.zeros(max(vocabulary.values()) + 1, bool)
        edge[[i for x, i in vocabulary.items() if (x.endswith(self.suffix) if self.suffix else x.startswith("\u0120"))]] = True
        return edge

    def forget(self) -> None:
        """Each known word has a number; its ids lie in ``flat`` from ``first[number]`` on."""
        self.known: dict[bytes, int] = {}
        self.first, self.flat = array("q", [0]), array("I")

    def encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.first.frombytes((ends + len(self.flat)).astype(np.int64).tobytes())
        self.flat.frombytes(ids.astype(np.uint32).tobytes())

    def _learn(self, words: list[bytes]) -> None:
        letters, others = [], []
        for word in words:
            text = word.decode()
            if self.mark is None or any(x in text for x in self.added):
                ids = np.array(self.encode(text).ids, np.uint32)
                self._add([word], ids, np.array([len(ids)]))
            else:
                (letters if self.edge is not None and text[:1] == " " and text[1:].isalpha() else others).append(word)
        fast = lambda x: np.array(self.tokenizer.encode_batch_fast([x.decode()], add_special_tokens=False)[0].ids, np.uint32)
        # One call for many words is faster than thousands.  Words of letters show their edges in the ids.
        for at in range(0, len(letters), 2000):
            some = letters[at:at + 2000]
            ids = fast(b"".join(some))
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(some):
                self._add(some, ids, edges + 1 if self.suffix else np.append(edges[1:], len(ids)))
            else:
                others += some
        # A special token between words keeps all others apart.
        for at in range(0, len(others), 2000):
            some = others[at:at + 2000]
            ids = fast(self.mark[1].encode().join(some))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids)) - np.arange(len(some))
            self._add(some, ids[ids != self.mark[0]], ends)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        bodies = [x.encode() for x in texts]
        begins = np.cumsum([0, *map(len, bodies)])
        starts = word_starts(np.frombuffer(b"".join([*bodies, b"   "]), np.uint8), begins, self.edge is not None)
        if not len(starts):
            return [b""] * len(texts)
        offsets = np.append(starts, begins[-1]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(bodies))]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn([x for x in distinct if x not in self.known])
        number = np.array([self.known[x] for x in distinct])[words.indices.to_numpy()]
        first = np.frombuffer(self.first, np.int64)
        sizes = first[number + 1] - first[number]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        found = np.frombuffer(self.flat, np.uint32)[np.repeat(first[number] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (ends[np.searchsorted(starts, begins)] * 4).tolist()
        return [found[i:j] for i, j in pairwise(cuts)]


def word_starts(raw: np.ndarray, begins: np.ndarray, signs: bool) -> np.ndarray:
    """Where the words of UTF-8 texts begin, which lie one after another and are followed by three spaces.

    A word begins at a space that a non-space follows.  With ``signs``, what follows
    a word's letters from the first ASCII sign on is a word of its own, so that words
    which differ only in their punctuation share their letters.
    """
    total = int(begins[-1])
    start = np.zeros(total + 1, bool)
    start[begins] = True
    after = np.flatnonzero(raw[:total] == 32) + 1
    after = after[~start[after]]
    code = raw[after].astype(np.int32) << 16 | raw[after + 1].astype(np.int32) << 8 | raw[after + 2]
    blank = np.isin(code >> 16, BLANKS[0]) | np.isin(code >> 8, BLANKS[1]) | np.isin(code, BLANKS[2])
    start[after[~blank] - 1] = True
    start[total] = False
    if signs:
        other = ~LETTER_BYTES[raw[:total + 1]]
        lead = np.flatnonzero((raw[:total] == 0xC3) | (raw[:total] == 0xC4))
        other[lead[np.isin(raw[lead].astype(np.int32) << 8 | raw[lead + 1], NO_LETTERS)]] = True
        stops, words = np.flatnonzero(other), np.flatnonzero(start)
        letters = words + (raw[words] == 32)
        stop = stops[np.searchsorted(stops, letters)]
        start[stop[(stop > letters) & (stop < np.append(words[1:], total)) & (raw[stop] < 128)]] = True
    return np.flatnonzero(start)


def encoder(path: str) -> Encoder:
    """The task process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(texts: list[str], size: int = 1 << 20):
    """Slices of a list that hold about ``size`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > size:
            yield texts[start:i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def _word_starts(encoding, at: int) -> dict[int, int]:
    """Position in the text of each word's start, and the tokens before it."""
    words, offsets = encoding.word_ids, encoding.offsets
    return {at + offsets[i][0]: i for i in range(len(words)) if i and (words[i] is None or words[i] != words[i - 1])}


def long_count(tokens: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a long text, encoded in overlapping chunks.

    Two chunks are spliced where both start a word.  What follows a word's start
    doesn't depend on what stands before it, so from there on both agree with the
    whole text.  A chunk's first word, which may lack its space, and its last
    one, which may be cut, don't count, nor do starts so near its end that a special
    string may be cut there.  Without a common start the overlap
    doubles, and in the end both chunks are encoded as one.
    """
    total, start, end, skipped = 0, 0, min(chunk, len(text)), 0
    margin = max(map(len, tokens.added), default=0)
    here = tokens.encode(text[:end])
    while end < len(text):
        reach, common = overlap, None
        mine = _word_starts(here, start)
        last = max(mine, default=start)
        while common is None and reach < end - start:
            begin = end - reach
            stop = min(begin + max(chunk, 2 * reach), len(text))
            after = tokens.encode(text[begin:stop])
            theirs = _word_starts(after, begin)
            shared = [x for x in theirs if x in mine and x != last and x <= end - margin and mine[x] >= skipped]
            common = min(shared, default=None)
            reach *= 2
        if common is None:
            end = min(end + max(chunk, end - start), len(text))
            here = tokens.encode(text[start:end])
            continue
        total += mine[common] - skipped
        here, start, end, skipped = after, begin, stop, theirs[common]
    return total + len(here) - skipped


def token_count(text: Column, path: str, chunk: int = 1 << 15, overlap: int = 512) -> Column:
    """The number of tokens of each text; null counts as empty.

    Texts of more than ``chunk`` characters go through ``long_count``.  No begin,
    end or padding tokens are added.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokens = encoder(path)
        out = np.zeros(len(texts), np.int64)
        is_long = texts.str.len().to_numpy() > chunk
        out[is_long] = [long_count(tokens, x, chunk, overlap) for x in texts[is_long]]
        out[~is_long] = [len(x) // 4 for some in pieces(texts[~is_long].tolist()) for x in tokens.ids(some)]
        return pd.Series(out)

    return count(F.coalesce(text.cast("string"), F.lit("")))


def token_counts(spark: SparkSession, root: str, path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), path or tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
