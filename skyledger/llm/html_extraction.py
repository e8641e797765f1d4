"""Extract the main text of web pages using maximum subsequence segmentation.

Words get positive scores and tags negative ones, based on how often their kind occurs in the
content of labelled pages. A linear scan then finds the contiguous region with the highest sum
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009).

A token's feature is its kind and its zone: inside or outside the page's article or main element,
or unknown if the page has no such markup. Every labelled token is also counted under the unknown
zone, so weights learned from pages with semantic markup generalise to pages without it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from skyledger.llm.html_tokens import (
    BLOCK_TAGS,
    INLINE_TAGS,
    LINK_WORDS,
    UNMARKED,
    WORDS,
    Token,
    tokenize,
)
from skyledger.llm.tasks import apply_text_udf, ship_package, sanitise_text

INSIDE = "inside"
OUTSIDE = "outside"
UNKNOWN = "unknown"
_KINDS = (WORDS, LINK_WORDS, "other", *sorted(BLOCK_TAGS | INLINE_TAGS))
# Prior probability that a feature is content, and the prior's strength as a token pseudocount.
_PRIOR_BY_ZONE = {INSIDE: 0.98, OUTSIDE: 0.02}
_PRIOR_BY_KIND = {WORDS: 0.8, LINK_WORDS: 0.2}
_PRIOR_TOKENS = 20
# Clip probabilities so that weights stay bounded regardless of the training set size.
_MAX_PROBABILITY = 0.995


@dataclass(frozen=True)
class ExtractionModel:
    """A model of a few hundred per-word and per-tag weights, keyed by (zone, kind)."""

    weights: Mapping[tuple[str, str], float]

    def __call__(self, pages: pa.Array) -> pa.Array:
        return pa.array(map(self.main_text, pages.to_pylist()), pa.string())

    def main_text(self, page: str) -> str:
        tokens = tokenize(page)
        scores = [
            (
                self.weights[zone, token.kind] * _token_size(token)
                if _affects_region_score(token)
                else 0.0
            )
            for token, zone in zip(tokens, _assign_zones(tokens))
        ]
        start, end = find_max_subarray(scores)
        if start == end:
            return ""
        while start and tokens[start - 1].kind not in BLOCK_TAGS:
            start -= 1
        while end < len(tokens) and tokens[end].kind not in BLOCK_TAGS:
            end += 1
        return "\n".join(filter(None, _iter_text_blocks(tokens[start:end])))


def fit_extraction_model(
    pages: DataFrame, region: Column | None = None
) -> ExtractionModel:
    """Fit the weights on all labelled ``html`` rows, pre-aggregating counts within each partition.

    ``region`` is a struct column with the ``start`` and ``end`` offsets of the page's content, in
    code points. If it is null or omitted, labels come from the page's article or main element, and
    pages without one are skipped. If no page is labelled, the weights fall back to the priors.
    """
    ship_package(pages.sparkSession)
    region = lit(None) if region is None else region
    labelled_df = pages.select(
        sanitise_text("html"), region.cast("struct<start: bigint, end: bigint>")
    )
    counts_df = (
        labelled_df.toDF("html", "region")
        .mapInArrow(
            _count_features, "zone string, kind string, content bigint, total bigint"
        )
        .groupBy("zone", "kind")
        .sum("content", "total")
    )
    feature_counts = {
        (zone, kind): (content, total)
        for zone, kind, content, total in counts_df.collect()
    }
    features = [(zone, kind) for zone in (INSIDE, OUTSIDE, UNKNOWN) for kind in _KINDS]
    return ExtractionModel(
        {
            key: _compute_weight(*key, *feature_counts.get(key, (0, 0)))
            for key in features
        }
    )


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add a ``text`` column with the top-scoring region of each full ``html``, one block per line.

    Boilerplate inside the region, such as adverts and forms, is removed. Character references are
    decoded and whitespace within a block is collapsed to a single space. Null pages, empty pages
    and pages without content produce an empty string. Ties go to the first region. Rows are
    processed independently, including duplicates. An existing ``text`` column is overwritten; all
    other columns are preserved.
    """
    return pages.withColumn(
        "text", apply_text_udf(pages.sparkSession, model, "string", "html")
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the max-sum half-open range (Kadane's algorithm); empty if no sum is positive."""
    best_range, best_sum = (0, 0), 0.0
    start, running_sum = 0, 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_range, best_sum = (start, end), running_sum
    return best_range


def _compute_weight(
    zone: str, kind: str, content_count: int, total_count: int
) -> float:
    """Return the content log odds (floored at zero) for words, or the log probability for tags."""
    prior = _PRIOR_BY_ZONE.get(zone) or _PRIOR_BY_KIND.get(kind, 0.5)
    probability = (content_count + prior * _PRIOR_TOKENS) / (
        total_count + _PRIOR_TOKENS
    )
    probability = min(max(probability, 1 - _MAX_PROBABILITY), _MAX_PROBABILITY)
    if kind in (WORDS, LINK_WORDS):
        return max(math.log(probability / (1 - probability)), 0.0)
    return math.log(probability)


def _assign_zones(tokens: list[Token]) -> list[str]:
    max_marking = max(
        (token.marking for token in tokens if not token.is_furniture), default=UNMARKED
    )
    if max_marking == UNMARKED:
        return [UNKNOWN] * len(tokens)
    return [INSIDE if token.marking >= max_marking else OUTSIDE for token in tokens]


def _affects_region_score(token: Token) -> bool:
    """Return False for boilerplate text, which is never output and must not bias the region."""
    return not (token.text and token.is_furniture)


def _token_size(token: Token) -> int:
    """Return the word count of a text token, or 1 for a tag."""
    return len(token.text.split()) if token.text else 1


def _iter_text_blocks(tokens: list[Token]) -> Iterator[str]:
    for _, group in groupby(tokens, lambda token: token.kind in BLOCK_TAGS):
        yield " ".join(
            "".join(token.text for token in group if not token.is_furniture).split()
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str, bool]] = Counter()
    for batch in batches:
        for page, region in zip(batch["html"], batch["region"].to_pylist()):
            tokens = tokenize(page.as_py())
            for token, zone in zip(tokens, _assign_zones(tokens)):
                if region and None not in region.values():
                    is_content = region["start"] <= token.position < region["end"]
                    counts[zone, token.kind, is_content] += _token_size(token)
                elif zone != UNKNOWN:
                    counts[zone, token.kind, zone == INSIDE] += _token_size(token)
    rows = [
        {
            "zone": target_zone,
            "kind": kind,
            "content": count * is_content,
            "total": count,
        }
        for (zone, kind, is_content), count in counts.items()
        for target_zone in {zone, UNKNOWN}
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
