"""Text jobs against brute force, on small made-up tables with nulls, repeats and clashing columns."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import repeats, windows
from touchline.llm.byte_repeats import remove_repeated_bytes
from touchline.llm.near_copies import TOKENS, confirmed, leaves, near_copies, trees_for, whole_sets, without_near_copies
from touchline.llm.packing import packed, token_pieces
from touchline.llm.repeats import repeated_spans
from touchline.llm.segmentations import Lattice, decoded, processor, sampled_segmentations, segmentations, units
from touchline.llm.shards import sharded
from touchline.llm.tokens import Encoder, long_count, token_count
from touchline.llm.toxicity import Network, toxicity, train
from touchline.llm.windows import anchors, byte_symbols, word_symbols
from touchline.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, kept int, spans string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up(seed: int = 1) -> list[tuple]:
    """Invented rows of a few words, so that passages, copies and ties abound."""
    draw = random.Random(seed)
    passage = [draw.choice("abcdef") * draw.randint(1, 3) for _ in range(30)]
    rows = []
    for i in range(40):
        words = [draw.choice("abcdefgh") * draw.randint(1, 4) for _ in range(draw.choice([0, 1, 5, 40]))]
        at = draw.randint(0, len(words))
        rows.append((i, "  ".join([*words[:at], *passage[draw.randint(0, 9):], *words[at:]]), i, "x"))
    return [*rows, rows[3], rows[3], (7, "another text under a used id", 0, None), (None, rows[5][1], 1, "y"), (50, None, None, None), (51, "", 1, "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


def flags(length: int, starts: list[int], window: int) -> list[bool]:
    out = [False] * length
    for x in starts:
        out[x:x + window] = [True] * window
    return out


def test_bytes_of_earlier_documents_go(docs):
    rows = [(2**63 - 1 if r[0] is None else r[0], (r[1] or "").encode()) for r in made_up()]
    first: dict = {}
    for doc, body in rows:
        for i in range(len(body) - 19):
            first[body[i:i + 20]] = min(doc, first.get(body[i:i + 20], doc))
    want = []
    for doc, body in rows:
        gone = flags(len(body), [i for i in range(len(body) - 19) if first[body[i:i + 20]] < doc], 20)
        want.append((doc, bytes(x for x, y in zip(body, gone, strict=True) if not y), sum(gone)))
    got = remove_repeated_bytes(docs, 20)
    assert got.columns == ["doc_id", "text", "spans", "kept", "n_removed", "n_spans"]
    assert sorted((2**63 - 1 if r.doc_id is None else r.doc_id, bytes(r.kept), r.n_removed) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("hot", [1, 20_000])
def test_word_windows_that_stood_earlier(docs, hot):
    """Frequent anchors take another way to the same spans."""
    docs = docs.where("doc_id <> 7")
    rows = sorted({(r[0], (r[1] or "")) for r in made_up() if r[0] not in (7, None)})
    first: dict = {}
    for doc, text in rows:
        words = text.split()
        for i in range(len(words) - 5):
            first.setdefault(tuple(words[i:i + 6]), (doc, i))
    want = {}
    for doc, text in rows:
        words = text.split()
        gone = flags(len(words), [i for i in range(len(words) - 5) if first[tuple(words[i:i + 6])] < (doc, i)], 6)
        if any(gone):
            want[doc] = {i for i, x in enumerate(gone) if x}
    got = {r.doc: {i for x in r.spans for i in range(x.begin, x.end)} for r in repeated_spans(docs, word_symbols, 6, 3, True, hot=hot).collect()}
    assert got == want


def test_common_lines_are_looked_up_by_stretch_of_text(spark, monkeypatch):
    """A made-up line that 400 documents share doesn't give a row for each of its windows in each of them."""
    draw, counts, write = random.Random(8), {}, repeats.written
    line = "".join(draw.choices("abcdefghij ", k=200))
    docs = spark.createDataFrame([(i, f"{i:04d}{line}") for i in range(400)], "doc_id long, text string")

    def counted(df, label, *more):
        table = write(df, label, *more)
        counts[label] = table.count()
        return table

    monkeypatch.setattr(repeats, "written", counted)
    found = repeated_spans(docs, byte_symbols, 50, 25, False, hot=10).collect()
    assert len(found) == 399
    assert all({i for x in r.spans for i in range(x.begin, x.end)} >= set(range(4, 204)) for r in found)
    assert counts["surroundings"] < 5000          # 400 documents have 60,000 such windows


def test_anchors_are_spread_evenly_over_buckets():
    name = anchors(np.random.default_rng(3).integers(97, 123, 200_000).astype(np.uint8), 50, 25)[0]
    _, there, edges = repeats._bucket_order(name, 20)
    assert len(there) == 20 and np.diff(edges).max() < 1.3 * len(name) / 20


def test_kept_words_are_joined_by_one_space(docs):
    for r in remove_repeated_words(docs, 6).collect():
        assert len(r.kept.split()) == r.n_words - r.n_removed and r.kept == " ".join(r.kept.split())


def test_texts_with_equal_checksums_stay_apart(spark):
    """Two rows without an id are two rows, even if a short checksum of their made-up texts is the same."""
    draw, seen = random.Random(9), {}
    while True:
        one = " ".join(f"w{draw.randint(0, 9999)}" for _ in range(12))
        other = seen.setdefault(zlib.crc32(one.encode()) & (2**31 - 1), one)
        if other != one:
            break
    docs = spark.createDataFrame([(None, one), (None, other)], "doc_id long, text string")
    assert {r.text for r in without_near_copies(docs).collect()} == {one, other}
    docs = docs.union(spark.createDataFrame([(1, one)], docs.schema))
    for found in (remove_repeated_bytes(docs, 20), remove_repeated_words(docs, 6)):
        assert {(r.doc_id, r.text, r.n_removed > 0) for r in found.collect()} == {(1, one, False), (None, one, True), (None, other, False)}


def test_near_copies_equal_an_exhaustive_join(spark):
    draw, rows = random.Random(4), []
    for group in range(12):
        # Invented copies: each changes a few words of its group's text.
        base = [f"w{draw.randint(0, 300)}" for _ in range(60)]
        for _ in range(8):
            words = [x if draw.random() > 0.03 else "changed" for x in base]
            rows.append((len(rows), " ".join(words).upper() if group % 2 else " ".join(words)))
    rows += [(200, None), (201, " "), (202, "one"), (203, "ONE"), rows[0], (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 80 * len(x | y) > 0:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    key = [2**63 - 1 if r[0] is None else r[0] for r in rows]
    want = sorted((key[i], len(sets[i]), min(k for k, g in zip(key, group, strict=True) if g == group[i])) for i in range(len(rows)))
    assert sorted((r.doc, r.n_shingles, r.component_id) for r in near_copies(docs, 2).collect()) == want
    kept = sorted(r.doc_id for r in without_near_copies(docs, 2).collect())
    assert kept == sorted({x[2] for x in want})


def test_documents_somewhat_like_a_large_group_do_not_meet_all_of_it(spark, monkeypatch):
    """Invented texts: near copies of one text, and others that keep about three quarters of its word pairs."""
    draw = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(240):
        words = list(base)
        for at in draw.sample(range(150), draw.randint(1, 4) if i % 4 else draw.randint(9, 12)):
            words[at] = f"x{i}y{at}"
        texts.append(words)
    sets = [set(zip(x, x[1:], strict=False)) for x in texts]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr("touchline.llm.near_copies.confirmed", counted)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {r.doc: r.component_id for r in near_copies(docs, 2).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert 30 < len(set(group)) and sum(compared[1:]) < 5 * len(texts)


def test_texts_are_gone_through_once_for_whole_sets(spark, monkeypatch):
    """Invented texts: copies with other words at the end, equal rows, and rows without an id or a text."""
    texts = [" ".join([f"w{x}" for x in range(40)] + [f"x{i}y{x}" for x in range(i % 5)]) for i in range(20)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0]), (None, None), (30, "something else")]
    calls = []

    def counted(*given):
        calls.append(1)
        return whole_sets(*given)

    monkeypatch.setattr("touchline.llm.near_copies.whole_sets", counted)
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(r.component_id for r in found) == [0] * 22 + [30, 2**63 - 1]
    assert len(calls) == 1


@pytest.mark.parametrize("percent", [50, 60, 80])
def test_trees_bring_pairs_at_the_threshold_together(percent):
    random_ = np.random.default_rng(5)
    one, other = random_.integers(0, 2**32, (2, 10_000, TOKENS), dtype=np.uint64)
    other = np.where(random_.random(one.shape) < percent / 100, one, other)
    trees = trees_for(percent, 4)
    met = (leaves(one, trees, 4) == leaves(other, trees, 4)).any(1)
    assert met.mean() > 0.995


def test_hopeless_thresholds_are_refused():
    with pytest.raises(ValueError, match="higher threshold"):
        trees_for(5, 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(none).count() == remove_repeated_words(none).count() == near_copies(none).count() == 0
    assert sharded(none, 4).count() == 0
    network = train([], [])
    assert none.select(toxicity(F.col("text"), network)).count() == 0


def test_shards_only_give_to_a_new_one(docs):
    rows = sharded(docs.withColumn("shard", F.lit("old")), 4).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR isn't set")
class TestTokenizers:
    ODD = ["", " a", "a  b   c\n\n d <|endoftext|> x<|endoftext|>y", "   ", "x" * 300, "don't   we'll 's", "\x1c b !\x1c", "é́ ́a ß", "a \ufdd0 b", "a b ", "a \n b c"]

    @pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
    def test_ids_by_word_equal_ids_of_the_whole(self, name):
        tokens = Encoder(f"{TOKENIZERS}/{name}")
        for text, ids in zip(self.ODD, tokens.ids(self.ODD), strict=True):
            assert np.frombuffer(ids, np.uint32).tolist() == tokens.encode(text).ids

    @pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
    def test_words_with_other_signs_share_their_letters(self, name):
        tokens = Encoder(f"{TOKENIZERS}/{name}")
        tokens.ids(["a stone, a stone. a stone; a stone"])
        assert len(tokens.known) == 6                 # "a", " a", " stone" and the three signs
        # Made-up text of letters, signs and white space that decide where words end.
        draw, parts = random.Random(5), ["a", "Bc", "\u0130", "\u00d7", "\u00e9", "e\u0301", "\u00bd", "1", "\u00a0", "\u3000", " ", " ", "\n", ",", ".", "'s", "<", "<|endoftext|>", "_", "\u6f22", "\u0434"]
        texts = ["".join(draw.choices(parts, k=draw.randrange(20))) for _ in range(2000)]
        for text, ids in zip(texts, tokens.ids(texts), strict=True):
            assert np.frombuffer(ids, np.uint32).tolist() == tokens.encode(text).ids, text

    def test_spliced_chunks_count_like_the_whole(self, docs):
        tokens = Encoder(f"{TOKENIZERS}/byte_bpe_50k.json")
        for text in [*self.ODD, " ".join(self.ODD), *[r[1] or "" for r in made_up()]]:
            for chunk, overlap in ((7, 2), (20, 4), (100, 16)):
                assert long_count(tokens, text, chunk, overlap) == len(tokens.encode(text).ids)
        got = docs.select("text", token_count(F.col("text"), f"{TOKENIZERS}/byte_bpe_50k.json", 50, 8).alias("n")).collect()
        assert all(r.n == len(tokens.encode(r.text or "").ids) for r in got)

    def test_chunks_may_end_inside_a_special_string(self):
        tokens = Encoder(f"{TOKENIZERS}/byte_bpe_50k.json")
        for gap in ("\n" * 3, "\n" * 60, "  ", ""):
            text = "one two three" + gap + "<|endoftext|> four" + gap + "<|endoftext|>" + " five six" * 9
            whole = len(tokens.encode(text).ids)
            for chunk in range(14, 14 + len(gap) + 16):
                assert long_count(tokens, text, chunk, 4) == whole, (gap, chunk)

    def test_packed_pieces_give_back_the_ids(self, docs):
        path = f"{TOKENIZERS}/word_bpe_49k.json"
        rows = packed(token_pieces(docs, path, 16), 16, 10).collect()
        used: dict = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == used.get(r.sequence_id, 0)
            used[r.sequence_id] = r.offset + r.length
        assert max(used.values()) <= 16 and sum(used.values()) > 0.9 * 16 * len(used)
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 4)
        want = [*Encoder(path).encode(made_up()[4][1]).ids, 1]
        assert np.frombuffer(b"".join(x for _, x in pieces), np.uint32).tolist() == want

    def test_segmentations_are_distinct_and_decode(self, docs):
        path = f"{TOKENIZERS}/piece_bpe_32k.model"
        found = segmentations(docs.dropDuplicates(["doc_id"]), path, 3).withColumn("again", decoded(F.col("ids"), path))
        rows = found.join(docs.dropDuplicates(["doc_id"]), "doc_id").collect()
        assert all(r.again == (r.text or "") for r in rows)
        assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)

    def test_all_segmentations_of_a_short_word(self):
        """With room for all of them, each way to cut the word comes once, with its share of all weights."""
        path = f"{TOKENIZERS}/piece_bpe_32k.model"
        model, text = processor(path), "the é\n"
        pieces = {model.id_to_piece(i): i for i in range(259, len(model))}

        def ways(rest: str):
            if not rest:
                yield (), 0.0
            for end in range(1, len(rest) + 1):
                if rest[:end] in pieces:
                    ids, log = (pieces[rest[:end]],), -np.log(2 - model.get_score(pieces[rest[:end]]))
                elif end == 1:
                    ids, log = tuple(model.piece_to_id(f"<0x{x:02X}>") for x in rest[0].encode()), -20.0
                else:
                    continue
                yield from ((ids + more, log + x) for more, x in ways(rest[end:]))

        want = {}
        for word in units(text):
            found = dict(ways(word))
            total = np.logaddexp.reduce(list(found.values()))
            want = {(*a, *b): x + y - total for a, x in (want or {(): 0.0}).items() for b, y in found.items()}
        found = Lattice(path, 1.0).samples(text, 10_000, np.random.default_rng(1))
        assert len(found) == len(want) and all(inclusion == 1 for *_, inclusion in found)
        for ids, log, _ in found:
            assert abs(want.pop(tuple(ids.tolist())) - log) < 1e-6

    def test_long_unbroken_and_unknown_text(self):
        path = f"{TOKENIZERS}/piece_bpe_32k.model"
        pieces = Lattice(path, 1.0)
        for text in ("x" * 70_000, "漢字😀" * 300, "   ", " " * 50 + "a", "a\n\n\tb ", "▁"):
            for ids, *_ in pieces.samples(text, 2, np.random.default_rng(3)):
                assert processor(path).decode(ids.tolist()) == text.replace("▁", " ")

    def test_sampled_segmentations_decode_to_their_documents(self, spark, docs, tmp_path):
        rows = docs.dropDuplicates(["doc_id"])
        rows.write.parquet(f"{tmp_path}/documents.parquet")
        found = sampled_segmentations(spark, str(tmp_path)).join(rows, "doc_id").collect()
        assert {r.doc_id for r in found} == {r.doc_id for r in rows.where("doc_id is not null").collect()}
        assert all(r.decoded_crc32 == zlib.crc32((r.text or "").encode()) for r in found)
        rows.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
        assert sampled_segmentations(spark, f"{tmp_path}/none").count() == 0

    def test_words_known_already_are_not_split_again(self, monkeypatch):
        text = "a few words, and  a few more " * 3
        pieces = Lattice(f"{TOKENIZERS}/piece_bpe_32k.model", 1.0)
        words = units(text)
        draw = lambda *known: [(x.tolist(), *y) for x, *y in pieces.samples(text, 3, np.random.default_rng(2), *known)]
        first = draw()
        monkeypatch.setattr("touchline.llm.segmentations.units", lambda text: 1 / 0)
        assert draw(words) == first and len(first) == 3

    def test_segmentations_come_up_as_often_as_they_should(self):
        pieces, random_ = Lattice(f"{TOKENIZERS}/piece_bpe_32k.model", 0.2), np.random.default_rng(2)
        first: dict = {}
        weight: dict = {}
        for _ in range(4000):
            (ids, log, _), *_ = found = pieces.samples("then", 2, random_)
            first[tuple(ids)] = first.get(tuple(ids), 0) + 1 / 4000
            for ids, log, inclusion in found:
                weight[tuple(ids)] = weight.get(tuple(ids), 0) + np.exp(log) / inclusion / 4000
                if tuple(ids) in first and first[tuple(ids)] > 0.2:
                    chance = float(np.exp(log))
        assert abs(max(first.values()) - chance) < 0.2 and abs(sum(weight.values()) - 1) < 0.05


def test_network_learns_words_of_one_kind():
    """Invented texts: those with a made-up bad word have label 1."""
    draw = random.Random(6)
    texts, labels = [], []
    for i in range(400):
        words = [f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.choice('klmn')}" for _ in range(draw.choice([3, 30, 120]))]
        labels.append(int(i % 4 == 0))
        if labels[-1]:
            words.insert(draw.randint(0, len(words)), draw.choice(["grumpf", "Zonk!", "blarg"]))
        texts.append(" ".join(words))
    network = train(texts[:300], labels[:300])
    assert isinstance(network, Network)
    right = (network.scores(texts[300:]) >= 0.5) == np.array(labels[300:])
    assert right.mean() > 0.95
    assert 0 <= network.scores([""])[0] < 0.5
    # The bad word counts between other spaces than ASCII's and inside an unbroken run.
    clean = "bak cen dil " * 12
    for text in (clean.replace(" ", "\u00a0") + "grumpf\u3000" + clean, "\u65e5\u672c" * 30 + "grumpf" + "\u8a9e" * 60, "q" * 200 + "grumpf" + "q" * 99):
        assert network.scores([text])[0] >= 0.5 > network.scores([text.replace("grumpf", "bakcen")])[0]


def test_hash_names_match_digests():
    body = b" ".join(hashlib.sha256(bytes([i % 7])).hexdigest()[:4].encode() for i in range(50))
    assert len(set(word_symbols(body).tolist())) == 7


def test_words_of_long_texts_are_never_cut(monkeypatch):
    draw = random.Random(3)
    texts = [b"".join(bytes([draw.choice(b"ab ")]) for _ in range(300)), b"x" * 90, b" " * 40 + b"y", b"", b"a" * 16 + b" b"]
    want = [word_symbols(x).tolist() for x in texts]
    monkeypatch.setattr(windows, "CHUNK", 16)
    assert [word_symbols(x).tolist() for x in texts] == want


def batch_sizes(batches):
    """One piece of length 1 for each row, with the number of rows that came together."""
    import pyarrow as pa

    for batch in batches:
        yield pa.RecordBatch.from_pydict({"length": [1] * batch.num_rows, "together": [batch.num_rows] * batch.num_rows})


def test_packing_hands_few_texts_to_python_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        rows = packed(spark.range(0, 3000, 1, 1).mapInArrow(batch_sizes, "length long, together long"))
        assert rows.agg(F.max("together"), F.count("together")).first() == (1000, 3000)
    finally:
        spark.conf.set(name, before)


def test_sessions_hand_few_texts_to_python_at_once(spark):
    rows = spark.range(0, 3000, 1, 1).mapInArrow(batch_sizes, "length long, together long")
    assert rows.agg(F.max("together"), F.count("together")).first() == (1000, 3000)
