"""Corpus processing jobs that read the ``documents``, ``labels`` and ``embeddings`` tables from a directory.

Each job returns one row per document, piece or vector, with checksums in place of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from flowprep.llm.bpe import BytePairCodec
from flowprep.llm.embedding_dedup import CollisionCountingLSH
from flowprep.llm.frames import materialize
from flowprep.llm.language import LanguageLearner
from flowprep.llm.packing import SequencePacker
from flowprep.llm.pii import RECOGNIZERS, detect_pii
from flowprep.llm.quality_rules import LabelModel
from flowprep.llm.rule_ensemble import RuleLearner
from flowprep.llm.simhash import SimHash
from flowprep.llm.statistics import with_statistics
from flowprep.llm.token_files import read_token_files, write_token_files
from flowprep.llm.tokenizing import DocumentTokenizer
from flowprep.llm.toxicity import ChainLearner
from flowprep.runtime import apply_defaults
from flowprep.sources.folders import Folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a calibrated score, holding out 25% from training."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    model = LanguageLearner().fit(docs.where(~col("held_out")))
    return model.predict(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score", "kept"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = SimHash(shingle_words, max_distance).groups(
        _read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document with a rule ensemble fitted on the quality labels, holding out 20% from training."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text"
    )
    model = RuleLearner().fit(
        docs, _read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0))
    )
    return model.predict(docs, threshold).select(
        "doc_id", "held_out", "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning checksums of the token ids and decoded bytes."""
    df = BytePairCodec.from_file(ranks).round_trip(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag toxic documents and return per-category probabilities, holding out 20% from training."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = ChainLearner().fit_seeded(
        docs, _read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0))
    )
    score = col("p_toxic")
    category_cols = (f"p_{link.category}" for link in chain.links[:-1])
    is_toxic = (score >= threshold).alias("toxic")
    return chain.predict(docs).select(
        "doc_id", is_toxic, score.alias("score"), *category_cols, _is_held_out(5, 0)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a checksum for the high-confidence entity types."""
    pii_df = detect_pii(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_votes(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Compute text statistics and mark each document as kept or rejected from the quality rules' weighted votes."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats_df = materialize(with_statistics(docs).drop("text"), "text-statistics")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = LabelModel.fit(stats_df).assess(stats_df, min_probability)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good", "n_objections"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token id checksum."""
    packer = SequencePacker()
    pieces = packer.cut(
        _read_table(spark, data_dir, "documents"),
        DocumentTokenizer.from_file(tokenizer, end_id),
    )
    return packer.place(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as flat files of token ids, then read back each document's offset, length and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    location = write_token_files(
        docs, DocumentTokenizer.from_file(tokenizer, end_id), output_dir
    )
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Group embeddings by cosine similarity, choosing the smallest id in each group as the one to keep."""
    return CollisionCountingLSH(min_cosine).groups(
        _read_table(spark, data_dir, "embeddings")
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(Folder(spark, data_dir).path(f"{name}.parquet"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
