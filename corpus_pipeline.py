"""Convert raw documents to token ids: filter, deduplicate documents and passages, mix and encode.

Each stage takes a SparkSession, the previous stage's DataFrame and the input table directory.
All but the last preserve the input columns. Each stage documents how it handles nulls, empty
texts, ties and duplicate rows. In every stage, long texts are processed without truncation, extra
columns may have any names, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.jaccard_join import JaccardJoin
from tabforge.llm.passage_dedup import PassageDedup
from tabforge.llm.queries import MIXER, encode_and_verify, fit_quality_rules, read
from tabforge.runtime import materialize, temporary_table
from tabforge.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or unlike those labelled high quality.

    Null and empty texts are dropped, and scores equal to the threshold pass. Long texts are scored
    in full. Duplicate rows get the same result. Other columns pass through regardless of name.
    """
    return docs.filter(fit_quality_rules(docs, read(spark, sf_dir, "labels")).keeps())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster; null ids sort last.

    Texts without words never match and are kept. Long texts are compared in full. Duplicate rows
    are reduced to one. Other columns pass through regardless of name.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 50-word passage, and recompute ``n_chars``.

    A document is dropped if all its words are removed. Null, empty and short texts are unchanged,
    and long texts are searched in full. The first occurrence is the one with the smallest id.
    Duplicate rows count as one document and get the same edits. Other columns pass through
    regardless of name.
    """
    deduplicated = PassageDedup().deduplicate(docs)
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to meet each source's target, then shuffle.

    Null is treated as a separate source. Texts without words are never sampled, long texts are not
    truncated, and duplicate rows are sampled together. Ties in the random order are broken by the
    smaller id. Other columns pass through regardless of name.
    """
    return MIXER.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify that they decode.

    ``shard`` and ``position`` preserve the mix order: they hold the row's source file number and
    its index in that file, or null if unavailable. A null text yields null ids and an empty text an
    empty list. Long texts are encoded in full, the leftmost merge wins ties, and duplicate rows are
    preserved. No other column is read.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        order_cols = dict.fromkeys(["shard", "position"], F.lit(None).cast("bigint"))
    else:
        shard = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
            "bigint"
        )
        order_cols = {"shard": shard, "position": metadata["row_index"]}
    return encode_and_verify(docs.withColumns(order_cols), carried=list(order_cols))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, storing intermediate Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            docs = stack.enter_context(temporary_table(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded corpus")
    paths = parser.parse_args()
    run(build_session(), paths.tables).write.parquet(paths.output)
