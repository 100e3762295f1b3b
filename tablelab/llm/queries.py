"""The operators applied to the ``documents`` table of a data folder.

Each job takes (spark, data_dir) and returns one row per document, or per piece
of a document, keyed by doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.llm import additive, centroids, divergence, fingerprints, language, licences, packing, quality_trees, sharding, simhash, source_mix, token_files, toxicity
from tablelab.llm.batches import remainder
from tablelab.llm.ranges import number_of_parts
from tablelab.llm.tokens import tokenizer_file
from tablelab.sources.storage import new_table_path
from tablelab.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return additive.quality_scores(docs, labels, held_out=remainder(3) == 1).select("doc_id", "held_out", "score", "predicted")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprints.fingerprint_edits(docs, number_of_parts(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    return language.languages(docs, held_out=remainder(3) == 1).select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    return quality_trees.quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.toxicity_scores(docs, labels, held_out=remainder(5) == 0).select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's place, length and checksum."""
    path = new_table_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY), path)
    return token_files.checksums(token_files.read_token_files(spark, path))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licences.licence_scan(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with its distance and the clusters' inertia."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards of near equal bytes, and return each one's place and checksum there."""
    return sharding.shard_digests(sharding.shard_documents(read_table(spark, data_dir, "documents")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source are from those of the other sources of its language, and which words stand out."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
