"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from flowprep.llm.frames import filter_by_scorer, temp_column_name
from flowprep.llm.language import LanguageLearner
from flowprep.llm.packing import SequencePacker
from flowprep.llm.pii import mask_pii
from flowprep.llm.quality_rules import drop_low_quality
from flowprep.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from flowprep.llm.simhash import SimHash
from flowprep.llm.tokenizing import DocumentTokenizer
from flowprep.runtime import prepare_job_folder
from flowprep.sources.folders import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or lack a confident match."""
    return filter_by_scorer(docs, LanguageLearner().fit(docs).predict)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or rejected by the combined quality rules."""
    return drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and SimHash near duplicates, keeping the row with the smallest id in each group."""
    return SimHash(shingle_words=4, max_distance=4).drop_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for the affected rows. All other rows pass through unchanged."""
    original_text_col = temp_column_name()
    masked_df = mask_pii(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk with its token ids, sequence and offset."""
    packer = SequencePacker()
    chunks_df = packer.cut(
        docs, DocumentTokenizer.from_file(PACKING_TOKENIZER, PACKING_END_ID)
    )
    return packer.place(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is written under the stage's name and read back."""
    job_folder = prepare_job_folder(spark, "corpus_pipeline", output_dir)
    docs = spark.read.parquet(Folder(spark, sf_dir).path("documents.parquet"))
    for name, stage in STAGES:
        docs = job_folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
