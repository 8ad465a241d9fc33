"""Extract the main text of web pages as the highest-scoring contiguous span of tokens.

Based on Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation", 2009. A word's score is the probability that words of its
kind are article text, and a tag is penalized by the probability that tags of its kind
are outside the article. The probabilities are estimated from labelled pages. A single
linear scan then finds the best span of each page, with no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from shelfscope.llm.html_tokens import (
    ARTICLE,
    BESIDE,
    FURNITURE,
    UNMARKED,
    Token,
    tokenize,
)

SAMPLE_PAGES = 5_000

# Prior probability that a token is in the article, by zone.
_ZONE_PRIORS = {ARTICLE: 0.999, UNMARKED: 0.5, BESIDE: 0.02, FURNITURE: 0.001}
# The prior's pseudo-count in tokens, and the fixed weight it retains for sites unlike the training data.
_PRIOR_TOKENS, _PRIOR_SHARE = 20, 0.2
# Penalty for a tag with article probability 0, relative to the score of a word with probability 1.
_TAG_PENALTY = 10

_COUNTS_SCHEMA = "is_tag boolean, zone string, kind string, inside boolean, size double"


@dataclass(frozen=True)
class TokenWeights:
    """Probability that a token is in the article, keyed by ``(is_tag, zone, kind)``. Defaults to the zone's prior."""

    chances: Mapping[tuple[bool, str, str], float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words and negative for tags."""
        is_tag = token.text is None
        probability = self.chances.get(
            (is_tag, token.zone, token.kind), _ZONE_PRIORS[token.zone]
        )
        return token.size * (
            _TAG_PENALTY * (probability - 1) if is_tag else probability
        )


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each row's full ``html``.

    Ads, forms and other marked boilerplate inside the best span are removed. On
    pages without article markup, so are reader comments detected by their structure.
    Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined with newlines; ``<br>`` also ends a block.

    Null, empty or boilerplate-only HTML gives an empty string. Malformed markup is
    parsed on a best-effort basis, and an unclosed menu or header does not hide a
    marked article. Ties go to the first span. All rows are kept, including
    duplicates, and empty input gives empty output. Time and memory are linear in
    the page length.
    """

    def extract_page_text(page: str) -> str:
        tokens = tokenize(page)
        return _render_text(
            token
            for token in tokens[find_max_sum_span(map(weights.score, tokens))]
            if token.zone != FURNITURE
        )

    return pages_df.withColumn("text", _apply_html_udf(extract_page_text))


def find_max_sum_span(scores: Iterable[float]) -> slice:
    """Return the first, shortest span with the maximum sum (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def label_by_markup(pages_df: DataFrame, sample_size: int = SAMPLE_PAGES) -> DataFrame:
    """Derive ``(html, text)`` training labels from article markup, for crawls without manual labels.

    About ``sample_size`` pages are sampled by a hash of ``page_id``.
    """
    modulus = max(1, -(-pages_df.count() // sample_size))
    sample_df = pages_df.filter(pmod(xxhash64("page_id"), lit(modulus)) == 0)
    article_text = _apply_html_udf(
        lambda page: _render_text(
            token for token in tokenize(page) if token.zone == ARTICLE
        )
        or None
    )
    return sample_df.select("html", article_text.alias("text"))


def train_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Train token weights on rows of ``html`` and ground-truth ``text``, which has one line per block.

    Rows with a null in either column are skipped, and empty input gives the priors.
    Each page is also counted as if it were unmarked, to train the weights for pages
    without article markup. Each task emits one count per token type, about a hundred in total.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Counter()
        for batch in batches:
            for page, text in zip(*batch.columns):
                if page.is_valid and text.is_valid:
                    for token, in_article in _align_tokens(
                        tokenize(page.as_py()), text.as_py()
                    ):
                        for zone in {token.zone, UNMARKED}:
                            sizes[
                                token.text is None, zone, token.kind, in_article
                            ] += float(token.size)
        if sizes:
            yield pa.record_batch(
                [*zip(*sizes), list(sizes.values())],
                ["is_tag", "zone", "kind", "inside", "size"],
            )

    counts_df = labelled_df.select(
        _valid_utf8_column("html"), _valid_utf8_column("text")
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
    totals_df = counts_df.groupBy("is_tag", "zone", "kind").agg(
        F.sum(when(col("inside"), col("size"))), F.sum("size")
    )
    probabilities = {}
    for is_tag, zone, kind, article_size, total_size in totals_df.collect():
        smoothed_probability = (
            (article_size or 0) + _PRIOR_TOKENS * _ZONE_PRIORS[zone]
        ) / (total_size + _PRIOR_TOKENS)
        # Round so that floating-point summation order does not change the result between runs.
        probabilities[is_tag, zone, kind] = round(
            (1 - _PRIOR_SHARE) * smoothed_probability
            + _PRIOR_SHARE * _ZONE_PRIORS[zone],
            6,
        )
    return TokenWeights(probabilities)


def _align_tokens(tokens: list[Token], text: str) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, in_article)``, true for ground-truth words, the tags between them and the title's opening tag."""
    expected_lines = {" ".join(line.split()) for line in text.split("\n")}
    matched_blocks = {
        block for block, line in _iter_lines(tokens) if line in expected_lines
    }
    match_scores = [
        (
            0
            if token.text is None
            else token.size if token.block in matched_blocks else -0.01
        )
        for token in tokens
    ]
    span = range(len(tokens))[find_max_sum_span(match_scores)]
    for index, token in enumerate(tokens):
        opens_title = (
            bool(span)
            and token.kind == "heading"
            and token.block == tokens[span.start].block
        )
        yield token, opens_title or (
            index in span and (token.text is None or token.block in matched_blocks)
        )


def _iter_lines(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    for block, runs in groupby(
        (token for token in tokens if token.text), attrgetter("block")
    ):
        if line := " ".join("".join(run.text for run in runs).split()):
            yield block, line


def _render_text(tokens: Iterable[Token]) -> str:
    return "\n".join(line for _, line in _iter_lines(tokens))


def _valid_utf8_column(name: str) -> Column:
    return make_valid_utf8(col(name).cast("string")).alias(name)


def _apply_html_udf(convert: Callable[[str], str | None]) -> Column:
    @arrow_udf("string")
    def convert_batch(pages: pa.Array) -> pa.Array:
        return pa.array([convert(page.as_py() or "") for page in pages], pa.string())

    return convert_batch(_valid_utf8_column("html"))
