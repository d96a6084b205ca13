"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graph_overlap.llm import (
    bpe, byte_model, language, main_text, manifest, mixing, ngram_join, packing, personal_data, phrase_index, quality, repeats, whitening,
)
from graph_overlap.sources.storage import table_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder, for operators whose tasks run this package's Python code.

    Python workers on this machine find the package where the main program did.
    """
    root = Path(__file__).resolve().parents[2]
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(root))
    return spark.read.parquet(table_path(folder, table))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word shingles at a similarity of 0.9."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), n=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and benchmark items it shares in runs of ten words."""
    found = phrase_index.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, in usual formats and as learned from context."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.spans_text(F.col("spans")), 256).alias("base_sha256"),
        personal_data.spans_text(F.concat("spans", "learned")).alias("spans"),
    )


def ranks_file(folder: str | None = None) -> str:
    """The multilingual byte-level BPE ranks in a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its tokens again, and return digests of both."""
    decoded = bpe.encode_and_decode(read_table(spark, folder, "documents"), ranks_file())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def _part(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` with ``part``, the hash of ``doc_id`` as text modulo ``parts``; rows without ID are in part 0."""
    return docs.withColumn("part", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(_part(docs.select("doc_id", "text", "lang"), 3).where("part != 1"))
    found = _part(language.identify(docs, model), 3)
    return found.select("doc_id", (F.col("part") == 1).alias("held_out"), "lang_pred", "score")


def packed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed training rows of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), ranks_file())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a byte model and a word model learned from four fifths of them."""
    docs = _part(read_table(spark, folder, "documents"), 5)
    return byte_model.score_documents(docs, F.col("part") == 1)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that the documents hold more than once."""
    left = repeats.remove_repeats(read_table(spark, folder, "documents"), length=200)
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return left.select("doc_id", n_bytes.cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the corpus manifest, and whether its text still proves the root.

    To show that the manifest catches damage, half of the documents are looked up
    with a text that lost its line ends.
    """

    def damaged(doc_id: Column, text: Column) -> Column:
        return F.when(F.crc32(doc_id.cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)

    proved = manifest.build_manifest(read_table(spark, folder, "documents"), damaged)
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    proved = proved.select("*", F.sha2(siblings, 256).alias("proof_sha256"), manifest.fold(F.col("found"), F.col("path")).alias("folded_root"))
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first eight whitened principal components, one row for each."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"), components=8)
    rows = white.select("*", F.posexplode("whitened").alias("i", "value"))
    return rows.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "i").alias("explained"),
        "identity_error",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources at weights 1, 2 and 3 takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.where("use = 1").select("doc_id", "size", "source_size", "target", "taken")
