"""Ready-to-run corpus jobs: ``job(spark, folder) -> DataFrame`` over the tables in a folder.

Each job applies one operator of this package, with production settings, to its whole
table. The operators themselves take DataFrames and have more options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.mixing import mixing_plan
from tripline.llm.packing import ByteBpe, pack_tokens
from tripline.llm.pages import fit_main_text, main_text
from tripline.llm.passages import without_repeats
from tripline.llm.pieces import PieceVocabulary, encode_texts
from tripline.llm.quality import fit_quality, with_quality
from tripline.llm.secrets import LEARNED, PATTERNS, learn_formats, secret_spans
from tripline.llm.simhash import simhash_components
from tripline.llm.toxicity import fit_toxicity, toxicity_score
from tripline.llm.vectors import exact_top_k, near_duplicate_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies.

    Finds re-posted and lightly edited documents, so that a corpus keeps one of each.
    """
    found = simhash_components(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens, and how many of each kind.

    ``spans`` lists every find as ``kind:start:end``. ``base_sha256`` is a digest of
    those that the fixed patterns found, to compare runs whose learned formats differ.
    """
    docs = table(spark, folder, "documents")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    of_kind = lambda kind: F.filter("found", lambda s: s.kind == kind)
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_formats(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(F.filter("found", lambda s: s.kind != LEARNED)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def packed_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048 for training.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.tiktoken``; by default, the one
    that ``TOKENIZER_DIR`` names.
    """
    vocabulary = ByteBpe(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_tokens(table(spark, folder, "documents"), vocabulary, length=2048)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, chosen by a checksum of the id, whose labels the model
    never sees, so that its accuracy can be measured there.
    """
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A training order in which small sources are read up to twice as often as large ones.

    One row for each reading of a document; order by ``position`` to read the mixture.
    """
    plan = mixing_plan(table(spark, folder, "documents"), max_passes=2.0)
    return plan.select("doc_id", "source", F.explode("_mix").alias("read")).select("doc_id", "source", "read.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes when passages of 400 bytes that stand elsewhere too are removed.

    ``kept_sha256`` is a digest of what remains.
    """
    return without_repeats(table(spark, folder, "documents"), length=400, with_bytes=False)


def sentencepiece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to exactly its text.

    ``tokenizers`` is the folder that holds ``piece_bpe_32k.model``; by default, the one
    that ``TOKENIZER_DIR`` names.
    """
    vocabulary = PieceVocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, verify=True).select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, comments and the like."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text(fit_main_text(), F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth embedding, exactly.

    The exact answers against which approximate indexes are measured.
    """
    return exact_top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to nearly equal ones of its label, and which one of a group to keep."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.98)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, chosen by a checksum of the id, whose labels the model
    never sees, so that its accuracy can be measured there.
    """
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_quality(docs, table(spark, folder, "labels").filter(~held_out))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
