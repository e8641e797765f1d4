"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. These come from annotated spans or, when only document labels
are available, from the words that best explain those labels. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col

from skyledger.llm.crf import ChainCrf, SequenceBatch, fit_crf
from skyledger.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    list_array,
    bounds_to_row_indexes,
    struct_array,
)
from skyledger.llm.tasks import apply_text_udf, iter_text_slices, expand_struct
from skyledger.llm.texts import (
    WORD,
    Spans,
    SubstringHashes,
    hashes_to_buckets,
    classify_characters,
    code_points,
    find_runs,
    lower_case,
    mix_hashes,
    window_start_mask,
    window_hashes,
)
from skyledger.llm.training import (
    MAX_LOG_ODDS,
    Calibration,
    Sample,
    SampleLimit,
    draw_labelled_sample,
)

_FEATURE_BITS = 22
_PREFIX_LENGTHS = (5, 7)
_SUFFIX_LENGTH = 5
_EPOCHS = 4
_STEPS_PER_EPOCH = 64
# Cap per-token probability so that a single outlier word cannot dominate a document's score.
_MAX_PROBABILITY = 0.99
# A word is toxic if its mean attribution, relative to each document's top word, exceeds this.
_MIN_ATTRIBUTION = 0.15
_ATTRIBUTION_PASSES = 3
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class _Tokens:
    """Lower-cased alphanumeric tokens for a batch of texts, with offsets relative to each text."""

    spans: Spans
    words: np.ndarray
    chains: SequenceBatch


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size CRF tagger (16 MB of weights) and the calibration for its document scores."""

    crf: ChainCrf
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        tokens = _tokenize(texts)
        # Round to float32: the low-order bits vary with batch position, which must not affect scores.
        marginals = (
            self.crf.marginals(tokens.chains)[0].astype(np.float32).astype(np.float64)
        )
        runs = find_runs(marginals >= 0.5, tokens.spans.bounds)
        lengths = runs.ends - runs.starts
        spans = struct_array(
            start=tokens.spans.starts[runs.starts],
            end=tokens.spans.ends[runs.ends - 1],
            probability=Ragged(
                marginals[marginals >= 0.5], lengths_to_bounds(lengths)
            ).sums()
            / lengths,
        )
        scores = self.calibration(_log_evidence_scores(marginals, tokens.spans.bounds))
        scores[np.diff(tokens.spans.bounds) == 0] = 0
        return struct_array(score=scores, spans=list_array(spans, runs.bounds))


def fit_on_spans(
    docs: DataFrame, annotations: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train on ``doc_id`` and ``spans``, a list of toxic (start, end) offsets in code points.

    An empty list marks a clean document and null an unlabelled one. ``limit`` caps the sample size.
    """
    sample = draw_labelled_sample(
        docs, annotations, array_size("spans") > 0, limit, col("spans")
    )
    batches = _tokenize_batches(sample)
    spans_per_doc = iter(sample.annotations.to_pylist())
    tags = [np.zeros(len(tokens.words), bool) for tokens in batches]
    for tokens, batch_tags in zip(batches, tags):
        for doc_slice in map(slice, tokens.spans.bounds[:-1], tokens.spans.bounds[1:]):
            starts = tokens.spans.starts[doc_slice]
            ends = tokens.spans.ends[doc_slice]
            for span in next(spans_per_doc):
                batch_tags[doc_slice] |= (starts < span["end"]) & (ends > span["start"])
    return _fit_model(sample, batches, tags)


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Train on ``doc_id`` and a 0/1 ``label_col`` per document. ``limit`` caps the sample size.

    Tokens are tagged toxic only in toxic documents, and only for words that explain the label.
    Null labels are ignored. With no toxic examples, the model predicts nothing as toxic.
    """
    sample = draw_labelled_sample(docs, labels, col(label_col).cast("int") == 1, limit)
    sample = sample.take(_find_novel_texts(_concat_words(_tokenize_batches(sample))))
    batches = _tokenize_batches(sample)
    words = _concat_words(batches)
    tags = np.isin(words.values, _select_toxic_words(words, sample))
    tags &= np.repeat(sample.labels, words.lengths)
    return _fit_model(
        sample, batches, np.split(tags, np.cumsum([len(b.words) for b in batches])[:-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its toxic ``spans``.

    A span covers consecutive tokens with marginals of at least 0.5, and holds half-open code point
    offsets and the mean marginal. A null text or one with no words scores 0 and has no spans. Rows
    are scored independently, including duplicates. Existing ``score`` and ``spans`` columns are
    overwritten; all other columns pass through.
    """
    return expand_struct(docs, _toxicity_prediction(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_toxicity_prediction(docs, model)["score"] < threshold)


def _toxicity_prediction(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(docs.sparkSession, model, _RESULT_SCHEMA)


def _tokenize(texts: pa.Array) -> _Tokens:
    characters = code_points(texts)
    word_spans = find_runs(
        classify_characters(characters.values) == WORD, characters.bounds
    )
    starts, ends = word_spans.starts, word_spans.ends
    hashes = SubstringHashes(lower_case(characters.values))
    words = hashes.between(starts, ends)
    previous_words = np.roll(words * window_start_mask(word_spans.bounds, 2), 1)
    feature_hashes = [
        words,
        mix_hashes(previous_words) + words,
        hashes.between(np.maximum(starts, ends - _SUFFIX_LENGTH), ends),
        *(
            hashes.between(starts, np.minimum(ends, starts + size))
            for size in _PREFIX_LENGTHS
        ),
    ]
    features = [
        hashes_to_buckets(values, _FEATURE_BITS, family)
        for family, values in enumerate(feature_hashes)
    ]
    text_starts = np.repeat(characters.bounds[:-1], np.diff(word_spans.bounds))
    spans = Spans(starts - text_starts, ends - text_starts, word_spans.bounds)
    return _Tokens(
        spans, words, SequenceBatch(np.array(features, np.int32), word_spans.bounds)
    )


def _log_evidence_scores(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's raw score: the log-scaled surprisal of having no toxic tokens."""
    return np.log1p(Ragged(-np.log1p(-_MAX_PROBABILITY * marginals**2), bounds).sums())


def _tokenize_batches(sample: Sample) -> list[_Tokens]:
    batch_bytes = sample.texts.nbytes // _STEPS_PER_EPOCH
    return [_tokenize(texts) for texts in iter_text_slices(sample.texts, batch_bytes)]


def _fit_model(
    sample: Sample, batches: list[_Tokens], tags: list[np.ndarray]
) -> ToxicityModel:
    examples = [
        (tokens.chains, batch_tags) for tokens, batch_tags in zip(batches, tags)
    ]
    crf = fit_crf(examples, 2**_FEATURE_BITS, _EPOCHS)
    if not any(batch_tags.any() for batch_tags in tags):
        return ToxicityModel(crf, Calibration(0.0, -MAX_LOG_ODDS))
    raw_scores = [
        _log_evidence_scores(crf.marginals(chains)[0], chains.bounds)
        for chains, _ in examples
    ]
    calibration = Calibration.fit(
        np.concatenate(raw_scores), sample.labels, sample.weights
    )
    return ToxicityModel(crf, calibration)


def _concat_words(batches: list[_Tokens]) -> Ragged:
    words = np.concatenate(
        [np.empty(0, np.uint64), *(tokens.words for tokens in batches)]
    )
    lengths = [length for tokens in batches for length in np.diff(tokens.spans.bounds)]
    return Ragged(words, lengths_to_bounds(np.array(lengths, np.int64)))


def _find_novel_texts(words: Ragged) -> np.ndarray:
    """Return the indexes of texts where at least half the shingles appear in no earlier text.

    Without this filter, many near-duplicates of a toxic text would make all its words look toxic.
    """
    shingles = window_hashes(words, 5)
    doc_indexes = bounds_to_row_indexes(shingles.bounds)
    _, first_indexes, inverse = np.unique(
        shingles.values, return_index=True, return_inverse=True
    )
    novel_counts = Ragged(
        doc_indexes[first_indexes][inverse] == doc_indexes, shingles.bounds
    ).sums()
    return np.flatnonzero(2 * novel_counts >= shingles.lengths)


def _select_toxic_words(words: Ragged, sample: Sample) -> np.ndarray:
    """Return the hashes of the words that explain the toxic labels.

    Candidates occur in at least two toxic documents, and more often in toxic than in clean ones.
    On each pass, every toxic document splits one unit of attribution among its candidates in
    proportion to their scores, and each word is rescored from the attribution it received. This
    filters out rare words that merely co-occur with a toxic word.
    """
    vocabulary, inverse = np.unique(words.values, return_inverse=True)
    vocab_size = len(vocabulary)
    doc_word_keys, _ = np.unique(
        bounds_to_row_indexes(words.bounds) * vocab_size + inverse, return_counts=True
    )
    doc_idx, word_idx = np.divmod(doc_word_keys, max(vocab_size, 1))
    is_toxic = sample.labels[doc_idx]
    weight = sample.weights[doc_idx]
    toxic_doc_counts = np.bincount(word_idx, is_toxic, vocab_size)
    precision = np.bincount(word_idx, is_toxic * weight, vocab_size) / (
        np.bincount(word_idx, weight, vocab_size) + 1
    )

    is_candidate = is_toxic & ((toxic_doc_counts >= 2) & (precision > 0.5))[word_idx]
    doc_idx = doc_idx[is_candidate]
    word_idx = word_idx[is_candidate]
    scores = toxic_doc_counts * precision
    for _ in range(_ATTRIBUTION_PASSES):
        attributions = (
            scores[word_idx] / np.bincount(doc_idx, scores[word_idx])[doc_idx]
        )
        scores = precision * np.bincount(word_idx, attributions, vocab_size)
    doc_max_scores = np.zeros(len(words))
    np.maximum.at(doc_max_scores, doc_idx, scores[word_idx])
    relative_scores = np.bincount(
        word_idx, scores[word_idx] / doc_max_scores[doc_idx], vocab_size
    )
    return vocabulary[relative_scores > _MIN_ATTRIBUTION * toxic_doc_counts]
