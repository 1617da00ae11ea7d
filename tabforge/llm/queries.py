"""Queries that run the corpus operators with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding, label). Vocabularies are read from ``tokenizer_dir``, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import flag
from tabforge.llm.clustering import KMeans
from tabforge.llm.documents import join_documents
from tabforge.llm.embedding_dedup import EmbeddingDedup
from tabforge.llm.jaccard_join import JaccardJoin
from tabforge.llm.language_id import LanguageIdentifier
from tabforge.llm.licenses import LicenseScanner
from tabforge.llm.mixing import SourceMixer
from tabforge.llm.passage_dedup import PassageDedup
from tabforge.llm.phrases import PhraseMiner
from tabforge.llm.pieces import PieceCodec
from tabforge.llm.quality_classifier import QualityClassifier
from tabforge.llm.quality_rules import QualityRules, QualityRulesModel
from tabforge.llm.token_counts import TokenCounter
from tabforge.sources.tables import table_path

EMBEDDING_DIMENSIONS = 64
MIXER = SourceMixer(weights=(3, 1, 2), scale=1.5, max_epochs=2)
MIN_QUALITY_SCORE = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document word, symbol and repetition counts, log ratio and quality flags."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_quality_rules(docs, read(spark, data_dir, "labels"))
        .transform(docs)
        .drop("text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document and their shards for a mix of 150% of the corpus."""
    return MIXER.plan(read(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    counter = TokenCounter.from_file(_vocabulary_path(tokenizer_dir, TOKEN_RANKS))
    counts = counter.by_section(read(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_tokens", "sections")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, of=3))
    model = LanguageIdentifier().fit(docs.filter("NOT held_out"))
    return model.transform(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect confirmed licence families and likely licence notice paragraphs in each document."""
    docs = read(spark, data_dir, "documents")
    return (
        LicenseScanner()
        .fit(docs)
        .transform(docs)
        .select("doc_id", "licenses", "findings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return PassageDedup().annotate(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(read(spark, data_dir, "documents"), tokenizer_dir)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin().classes(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "text"
    )
    labels = _quality_by_id(read(spark, data_dir, "labels").filter(~_in_fold(0, of=5)))
    model = QualityClassifier("quality").fit_by_id(docs, labels)
    predicted = flag(F.col("score") >= MIN_QUALITY_SCORE).alias("predicted")
    return model.transform(docs).select(
        "doc_id", "held_out", "score", predicted, "attention"
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label at cosine similarity >= 0.93."""
    return EmbeddingDedup().classes(read(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive phrases per language with at least 100 occurrences each."""
    return PhraseMiner().collocations(read(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and distance after ten iterations of k-means with k=8."""
    return KMeans(EMBEDDING_DIMENSIONS).cluster(read(spark, data_dir, "embeddings"))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, name))


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRulesModel:
    """Fit likelihood ratios on ``docs``, using those labelled quality 1 as the trusted subset."""
    positive_labels = _quality_by_id(labels).filter("quality = 1")
    joined = join_documents(
        docs.select("doc_id", "text"), positive_labels, "left", ["doc_id"]
    )
    return QualityRules().fit(joined.withColumn("trusted", F.col("quality") == 1))


def encode_and_verify(
    docs: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Encode each row with SentencePiece and verify the round trip.

    Returns ``doc_id``, ``n_pieces``, ``round_trip``, ``piece_ids`` and the passthrough columns
    listed in ``carried``.
    """
    codec = PieceCodec.from_file(_vocabulary_path(tokenizer_dir, PIECE_MODEL))
    n_pieces = F.zeroifnull(F.array_size("piece_ids")).cast("bigint").alias("n_pieces")
    encoded = codec.encode(docs.select("doc_id", "text", *carried))
    return encoded.select("doc_id", n_pieces, "round_trip", "piece_ids", *carried)


def _quality_by_id(labels: DataFrame) -> DataFrame:
    """Deduplicate valid labels by ``doc_id``, keeping the lowest quality on conflict."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``of`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _vocabulary_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
