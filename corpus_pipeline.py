"""Turns raw documents into token ids for training a language model.

Toxic documents go, one of each group of near copies stays, credentials are blanked,
sources are brought to their target weights, and what is left is encoded. Each stage takes
the session, the documents that the stage before kept and the folder of the other
tables. All but the last return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.jobs import table
from tripline.llm.mixing import mixed
from tripline.llm.pieces import PieceVocabulary, encode_texts
from tripline.llm.secrets import learn_formats, redacted
from tripline.llm.shared import settled
from tripline.llm.simhash import simhash_components
from tripline.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likelier ordinary than toxic; null and empty texts stay if the model finds them so."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity_score(model, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if no row has an id.

    Ids can be null or repeat, so rows are told apart by a number of their own.
    """
    # The documents' own columns stay together in one, so that none clashes with the number.
    numbered = settled(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")  # in this order, null ids come last
    groups = simhash_components(numbered.select(place.alias("place"), "doc.text"), shingle=4, distance=4, id_col="place")
    firsts = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return numbered.join(firsts, "row", "left_semi").select("doc.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every credential in the texts by ``[secret]`` and count their characters anew; null texts stay null."""
    clean = docs.withColumn("text", redacted(F.col("text"), learn_formats(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice as often as those of the largest; null sources are one."""
    return mixed(docs, max_passes=2.0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each text's SentencePiece ids, by the model in the folder that ``TOKENIZER_DIR`` names; null texts have null."""
    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each one's result is stored before the next begins."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder))
    return docs
