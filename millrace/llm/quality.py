"""Document quality classifier that uses attention pooling over all passages.

Passage features cover byte frequencies, word frequencies, word lengths, and repetition both within the passage and of
earlier text. The ``attention`` module learns to weight and score passages from labelled documents. Only text is used.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    group_start_mask,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from millrace.llm.attention import GatedAttention, TrainingConfig
from millrace.llm.corpus import bounded_sample, text_or_empty, deduplicate_documents
from millrace.llm.shingles import hash_words, split_words

_WORD_BUCKETS, _LENGTH_BUCKETS = 128, 16
_REPETITION_NGRAM_SIZES = (1, 2, 4)
# Group bytes into classes so that a symbol unseen in training still counts as a symbol.
_BYTE_CLASS_PATTERN = re.compile(
    rb"([a-z])|([A-Z])|([0-9])|([\x80-\xff])|([.,])|(\s)|(.)"
)
_BYTE_TO_CLASS = np.array(
    [_BYTE_CLASS_PATTERN.match(bytes([byte])).lastindex - 1 for byte in range(256)]
)
_NUM_FEATURES = (
    256
    + _BYTE_CLASS_PATTERN.groups
    + _WORD_BUCKETS
    + _LENGTH_BUCKETS
    + 2 * len(_REPETITION_NGRAM_SIZES)
    + 3
)


def _sqrt_bucket_frequencies(
    passage_ids: np.ndarray, buckets: np.ndarray, n_passages: int, width: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency within each passage."""
    counts = (
        np.bincount(passage_ids * width + buckets, minlength=n_passages * width)
        .reshape(n_passages, width)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_mask(keys: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occurred earlier in the same group."""
    bits = len(keys).bit_length()
    sorted_keys = np.sort(
        mix64(keys + group_ids.astype(np.uint64)) >> bits << bits
        | np.arange(len(keys), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(keys), dtype=bool)
    is_duplicate[
        sorted_keys[~group_start_mask(sorted_keys >> bits)] & (2**bits - 1)
    ] = True
    return is_duplicate


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets into it.

    Texts are split evenly into passages of at most ``passage_words`` words. A text without words yields one empty
    passage.
    """
    words = split_words(texts)
    hashes = hash_words(words)
    n_words = np.diff(words.offsets)
    lengths = words.ends - words.starts
    passage_counts = np.maximum(-(-n_words // passage_words), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    positions = concat_ranges(0, n_words)
    passage_ids = (
        offsets[text_ids] + positions * passage_counts[text_ids] // n_words[text_ids]
    )
    n_passages = offsets[-1]
    passage_sizes = np.bincount(passage_ids, minlength=n_passages)

    repeat_masks, ngram_hashes = [
        (hashes == np.roll(hashes, 1)) & (positions > 0)
    ], hashes
    for width in _REPETITION_NGRAM_SIZES:
        repeat_masks += [
            _duplicate_mask(ngram_hashes, passage_ids),
            _duplicate_mask(ngram_hashes, text_ids),
        ]
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA
            + np.roll(ngram_hashes, width) * (positions >= width)
        )
    repeat_rates = [
        np.bincount(passage_ids[mask], minlength=n_passages)
        / np.maximum(passage_sizes, 1)
        for mask in repeat_masks
    ]
    # Include each word's trailing whitespace character.
    word_bytes = words.data[concat_ranges(words.starts, lengths + 1)]
    byte_passage_ids = np.repeat(passage_ids, lengths + 1)
    features = [
        _sqrt_bucket_frequencies(byte_passage_ids, word_bytes, n_passages, 256),
        _sqrt_bucket_frequencies(
            byte_passage_ids,
            _BYTE_TO_CLASS[word_bytes],
            n_passages,
            _BYTE_CLASS_PATTERN.groups,
        ),
        _sqrt_bucket_frequencies(
            passage_ids,
            (hashes % _WORD_BUCKETS).astype(np.int64),
            n_passages,
            _WORD_BUCKETS,
        ),
        _sqrt_bucket_frequencies(
            passage_ids,
            np.minimum(lengths, _LENGTH_BUCKETS) - 1,
            n_passages,
            _LENGTH_BUCKETS,
        ),
        np.column_stack(
            [
                *repeat_rates,
                np.log1p(passage_sizes),
                np.repeat(np.log1p(n_words), passage_counts),
            ]
        ),
    ]
    return np.hstack(features, dtype=np.float32), offsets


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        features, offsets = extract_passage_features(batch["text"], passage_words)
        bags = [
            bag.tobytes()
            for bag in np.split(features.astype(np.float16), offsets[1:-1])
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], pa.array(bags)],
            ["doc_id", "label", "bag"],
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained attention network and the passage length it expects."""

    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_documents: int = 10_000,
        sample_passages: int = 40_000,
        passage_words: int = 96,
        config: TrainingConfig | None = None,
    ) -> "QualityClassifier":
        """Train on the documents marked 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``label``).

        Training uses a pseudo-random sample of whole documents, capped at ``sample_documents`` documents and
        ``sample_passages`` total passages (under 1 KB each). Other label values are ignored, and a document with both
        labels counts as bad. Null and duplicate ids are handled as in ``deduplicate_documents``. With no training
        data, every score is 0.5.
        """
        texts = deduplicate_documents(documents)
        valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
            F.col("label").isin(0, 1)
        )
        labelled = (
            valid_labels.join(texts, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        sampled_labels = bounded_sample(labelled, "doc_id", sample_documents)
        passage_count = F.greatest(
            F.ceil(F.regexp_count("text", F.lit(r"\S++")) / passage_words), F.lit(1)
        )
        doc_sizes = texts.join(F.broadcast(sampled_labels), "doc_id").select(
            F.xxhash64("doc_id"), "doc_id", "label", passage_count
        )
        sample, passage_budget = [], sample_passages
        for _, doc_id, label, n_passages in sorted(doc_sizes.collect()):
            if n_passages <= passage_budget:
                sample.append((doc_id, label))
                passage_budget -= n_passages

        train_docs = texts.join(
            F.broadcast(
                texts.sparkSession.createDataFrame(sample, "doc_id long, label int")
            ),
            "doc_id",
        )
        featurized = train_docs.mapInArrow(
            partial(_featurize_batches, passage_words=passage_words),
            "doc_id long, label int, bag binary",
        )
        bags = featurized.toArrow().sort_by("doc_id")
        data, offsets = flatten_strings(bags["bag"].combine_chunks())
        features = data.view(np.float16).reshape(-1, _NUM_FEATURES)
        offsets = offsets // (2 * _NUM_FEATURES)
        return cls(
            GatedAttention.fit(
                features, offsets, bags["label"].to_numpy(), config or TrainingConfig()
            ),
            passage_words,
        )

    def score(self, documents: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each row's ``doc_id``, ``passthrough_cols``, a ``score`` in [0, 1] and per-passage ``attention``.

        Requires no shuffle. Null text is scored as an empty string. Duplicate rows and rows with a null id are
        scored normally.
        """
        inputs = documents.select(
            text_or_empty(), F.struct("doc_id", *passthrough_cols).alias("carried")
        )
        score_cols = {
            "score": F.lit(None).cast("double"),
            "attention": F.lit(None).cast("array<double>"),
        }
        scored = inputs.mapInArrow(
            self._score_batches, inputs.select("carried").withColumns(score_cols).schema
        )
        return scored.select("carried.*", *score_cols)

    def _score_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features, offsets = extract_passage_features(
                batch["text"], self.passage_words
            )
            result = self.network(features, offsets)
            columns = [
                batch["carried"],
                result.scores,
                to_list_array(result.attention, offsets),
            ]
            yield pa.record_batch(columns, ["carried", "score", "attention"])
