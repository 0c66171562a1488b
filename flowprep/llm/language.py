"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal under an elastic-net penalty (McMahan et al., 2013), and the probabilities
are calibrated with temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, greatest, lit

from flowprep.functions.names import quoted
from flowprep.llm.arrays import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    local_indices,
)
from flowprep.llm.frames import materialize, uniform_hash
from flowprep.llm.texts import (
    Fields,
    to_code_points,
    letter_table,
    pad_texts,
    iter_text_chunks,
    sanitize_text,
    with_text_fields,
)
from flowprep.runtime import ship_package
from flowprep.sources.folders import Folder

UNDETERMINED = "und"

# N-grams of 1 to MAX_NGRAM_LENGTH characters are hashed into N_BUCKETS features. Together with MAX_LANGUAGES, this
# bounds the model size.
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256

# Every nth example of each language is held out for temperature calibration.
CALIBRATION_STEP = 5

_MODEL_FILE = "languages.json"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one column per language and one row for each of the ``buckets`` retained by L1 regularization.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and a ``kept`` flag, using only the text and no shuffle.

        Texts that are null or contain no letters get ``und`` and a score of 0. ``kept`` is false for these and for
        texts scoring below ``min_score``. Ties go to the first language in sorted order. A model with no languages
        always predicts ``und`` and, having no basis for filtering by score, keeps every text that contains a letter.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, kept boolean"
        return with_text_fields(
            docs, text, lambda texts: model.value._classify(texts, min_score), schema
        )

    def save(self, folder: Folder) -> None:
        folder.write_json(
            _MODEL_FILE,
            {name: np.asarray(value).tolist() for name, value in vars(self).items()},
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        saved = folder.read_json(_MODEL_FILE)
        idf, weights = (
            np.array(saved[name], np.float32) for name in ("idf", "weights")
        )
        return cls(
            tuple(saved["languages"]),
            idf,
            np.array(saved["buckets"], int),
            weights,
            saved["temperature"],
        )

    def _classify(self, texts: pa.Array, min_score: float) -> Fields:
        buckets, counts, sizes = count_ngrams(texts)
        has_letters = sizes > 0
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
                "kept": has_letters,
            }
        bucket_to_row = np.full(N_BUCKETS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        rows = bucket_to_row[buckets]
        in_model = rows >= 0
        weights = self.weights.reshape(-1, len(self.languages))[rows[in_model]]
        terms = weights.T * tf_idf(buckets, counts, sizes, self.idf)[in_model]
        doc_indices = parent_indices(sizes)[in_model]
        logits = np.column_stack(
            [
                np.bincount(doc_indices, language_terms, len(texts))
                for language_terms in terms
            ]
        )
        scores = (
            np.exp(_log_softmax(logits / self.temperature).max(axis=1)) * has_letters
        )
        predictions = np.where(
            has_letters,
            np.array(self.languages, object)[logits.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": scores,
            "kept": has_letters & (scores >= min_score),
        }


@dataclass(frozen=True)
class LanguageLearner:
    """Computes document frequencies over all labelled texts and fits the weights on a bounded sample.

    The sample is stratified with an equal quota per language. It contains at most ``max_examples`` untruncated texts
    and at most ``max_entries`` non-zero features in total.
    """

    max_examples: int = 5_000
    max_entries: int = 10_000_000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def fit(
        self, docs: DataFrame, text: str = "text", language: str = "lang"
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter. If there are none, the model has no languages.

        Training examples are deduplicated. The model doesn't depend on row order or partitioning.
        """
        labelled = docs.select(
            sanitize_text(text).alias("text"),
            col(quoted(language)).cast("string").alias("lang"),
        )
        labelled = labelled.where(col("lang").isNotNull())
        lang_counts = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"{language} has more than {MAX_LANGUAGES} distinct values"
            )
        idf = (
            np.log(
                (1 + sum(lang_counts.values()))
                / (1 + count_document_frequencies(labelled))
            ).astype(np.float32)
            + 1
        )
        return self._fit_sample(self._sample(labelled, lang_counts), idf)

    def _sample(self, labelled: DataFrame, lang_counts: dict[str, int]) -> pa.Table:
        """Return n-gram counts for a stratified sample. The sort key ``turn`` is uniform on [0, 1) per language."""
        quota = self.max_examples / max(1, len(lang_counts))
        quota_ratios = create_map(
            *(
                lit(x)
                for lang, count in lang_counts.items()
                for x in (lang, count / quota)
            )
        )
        sample_key = uniform_hash("text", "lang") * greatest(
            quota_ratios.cast("map<string, double>")[col("lang")], lit(1.0)
        )
        sampled = (
            labelled.withColumn("turn", sample_key)
            .where("turn < 1")
            .dropDuplicates(["turn"])
        )
        ngram_counts = with_text_fields(
            sampled,
            "text",
            _compute_ngram_fields,
            "buckets array<int>, counts array<int>, size int",
        )
        ngram_counts = materialize(
            ngram_counts.where("size > 0").drop("text"), "language-sample"
        )
        candidates = (
            ngram_counts.select("turn", "size")
            .orderBy("turn")
            .limit(self.max_examples)
            .toArrow()
        )
        selected_keys = candidates["turn"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= self.max_entries
        ]
        return (
            ngram_counts.where(col("turn") <= float(selected_keys.max(initial=-1)))
            .toArrow()
            .sort_by("turn")
        )

    def _fit_sample(self, sample: pa.Table, idf: np.ndarray) -> LanguageModel:
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        buckets, offsets = flatten_lists(sample["buckets"].combine_chunks())
        values = tf_idf(
            buckets,
            flatten_lists(sample["counts"].combine_chunks())[0],
            np.diff(offsets),
            idf,
        )
        seen = np.bincount(buckets, minlength=N_BUCKETS) > 0
        features = (np.cumsum(seen, dtype=np.int32) - 1)[buckets]
        examples = [
            (features[a:b], values[a:b], label)
            for a, b, label in zip(offsets, offsets[1:], labels)
        ]

        holdout = np.zeros(len(labels), bool)
        holdout[np.argsort(labels, kind="stable")] = (
            local_indices(np.bincount(labels)) + 1
        ) % CALIBRATION_STEP == 0
        weights = self.follow_the_leader(
            [examples[i] for i in np.flatnonzero(~holdout)], seen.sum(), len(languages)
        )
        logits = np.array(
            [examples[i][1] @ weights[examples[i][0]] for i in np.flatnonzero(holdout)]
        )
        temperature = fit_temperature(logits, labels[holdout])
        nonzero = weights.any(axis=1)
        return LanguageModel(
            tuple(languages),
            idf,
            np.flatnonzero(seen)[nonzero],
            weights[nonzero],
            temperature,
        )

    def follow_the_leader(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit weights with FTRL-Proximal. Each example is a tuple of feature indices, feature values and a label."""
        z_sums, grad_sq_sums = np.zeros((2, n_features, n_classes), np.float32)

        def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
            return (np.clip(z, -self.l1, self.l1) - z) / (
                (self.smoothing + norm) / self.learning_rate + self.l2
            )

        for _ in range(self.epochs):
            for features, values, label in examples:
                z, grad_sq = z_sums.take(features, axis=0), grad_sq_sums.take(
                    features, axis=0
                )
                norm = np.sqrt(grad_sq)
                weights = compute_weights(z, norm)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_sq += gradient * gradient
                grad_sq_sums[features] = grad_sq
                z_sums[features] = (
                    z
                    + gradient
                    - (np.sqrt(grad_sq) - norm) / self.learning_rate * weights
                )
        return compute_weights(z_sums, np.sqrt(grad_sq_sums))


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram buckets, their counts, and the number of buckets per text.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed into one space. Texts with no
    letters have no buckets.
    """
    characters, lengths = to_code_points(pad_texts(pc.utf8_lower(texts), " "))
    starts = sizes_to_offsets(lengths)[:-1]
    is_letter = letter_table().take(characters)
    is_separator = ~is_letter & (characters < 128)
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[starts] = True
    keep_mask &= np.repeat(np.logical_or.reduceat(is_letter, starts), lengths)
    characters = np.where(is_separator, _SPACE, characters)[keep_mask]
    doc_bits = (
        parent_indices(lengths)[keep_mask].astype(
            np.min_scalar_type(len(texts) * N_BUCKETS)
        )
        << BUCKET_BITS
    )

    keys = []
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + characters[offset:]
        ) * _HASH_MULTIPLIER
        start_doc_bits = doc_bits[: len(hashes)]
        keys.append(
            (start_doc_bits | (hashes >> (32 - BUCKET_BITS)))[
                start_doc_bits == doc_bits[offset:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    sizes = np.bincount(
        (unique_keys >> BUCKET_BITS).astype(np.int64), minlength=len(texts)
    )
    return (unique_keys & (N_BUCKETS - 1)).astype(np.int32), counts, sizes


def tf_idf(
    buckets: np.ndarray, counts: np.ndarray, sizes: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute TF-IDF values with sublinear term frequency, L2-normalized per text."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    norms = np.sqrt(
        np.bincount(parent_indices(sizes), values * values, len(sizes)),
        dtype=np.float32,
    )
    return values / np.repeat(norms, sizes)


def count_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the ``text`` values containing each bucket. Each task pre-aggregates and shuffles one count per bucket."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(totals, count_ngrams(chunk["text"])[0], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    frequencies = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        frequencies["bucket"].to_numpy(), frequencies["n"].to_numpy(), N_BUCKETS
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 if there are no examples.

    Targets are Laplace-smoothed; otherwise a perfectly classified sample would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    candidates = np.geomspace(0.01, 100, 401)
    return float(
        min(
            candidates,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _compute_ngram_fields(texts: pa.Array) -> Fields:
    buckets, counts, sizes = count_ngrams(texts)
    offsets = sizes_to_offsets(sizes)
    return {
        "buckets": to_list_array(buckets, offsets),
        "counts": to_list_array(counts, offsets),
        "size": sizes,
    }


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
