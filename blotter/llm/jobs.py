"""Runnable jobs over the text tables of a data folder, one per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import alignment, byte_pairs, decontamination, language, lines, minhash, packing, passages, sharding, token_counts, token_shards, vectors
from blotter.llm.tokens import tokenizer_path
from blotter.session import run_folder
from blotter.sources.tables import read_table

#: Shorter lines (brackets, single words) repeat without being copies.
SHORTEST_LINE = 20


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text packed into sequences of 2048 byte-level tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every text as compressed shards and read them back."""
    folder = run_folder(spark, "token_shards")
    token_shards.write_shards(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return token_shards.read_shards(spark.read.parquet(folder))


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text under the byte-level tokenizer."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every text, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit(documents.where(~language.held_out()))
    found = language.identify(documents, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), 85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, and how many went."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    repeated = lines.repeated_lines(documents, least_bytes=SHORTEST_LINE)
    return lines.drop_lines(documents, repeated, count="n_removed")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    found = passages.remove_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level and sentencepiece tokens of every text, linked where they end together."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), *paths, ends_only=True)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded by byte pairs and decoded again."""
    return byte_pairs.check_round_trip(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
