"""Prepare a corpus of documents for training: a chain of whole-table stages.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table in a folder.
Each stage works on all that its predecessor kept.  Its result is written and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.near_copies import without_near_copies
from touchline.llm.packing import packed, token_pieces
from touchline.llm.tables import table, written
from touchline.llm.tokens import tokenizer_file
from touchline.llm.toxicity import labelled_texts, toxicity, train
from touchline.llm.word_repeats import remove_repeated_words

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones scores below ``TOXIC``."""
    network = train(*labelled_texts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")))
    return docs.where(toxicity(F.col("text"), network) < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the windows of 20 words that stood earlier.

    Texts without repeats stay as they are, and those that hold nothing else go.
    """
    found = remove_repeated_words(docs.withColumn("before", F.struct("*")))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("before.text"))
    rows = found.where("n_removed = 0 OR n_removed < n_words").withColumn("cut", text)
    changed = {"text": F.col("cut"), "n_chars": F.char_length("cut").cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[(F.when(F.col("n_removed") > 0, changed[x]).otherwise(F.col("before")[x]) if x in changed
                          else F.col("before")[x]).alias(x) for x in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packed(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated passages", cut_repeated_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the corpus in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
