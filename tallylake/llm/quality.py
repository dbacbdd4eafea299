"""Filter out documents whose text statistics are outliers for their language and source.

Low-quality documents are common enough to bias the ordinary mean and covariance, masking outliers. The minimum
covariance determinant (MCD) estimator uses only the most concentrated fraction of each group. It is fitted with
concentration steps (Rousseeuw and Van Driessen, 1999) over all documents: Spark aggregates moments by group and
distance bin, and the closest fraction gives the next estimate. A group's documents are never collected into one task.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline_outer,
    lit,
    log2,
    posexplode,
    rint,
    sqrt,
    struct,
    to_json,
    when,
)

from tallylake.llm.batches import (
    bounds,
    count_by_run,
    window_coverage_mask,
    flat,
    reduce_windows,
    list_lengths,
    parent_indices,
    split_words,
    split_text_batches,
    window_starts,
)
from tallylake.llm.documents import doc_id, text
from tallylake.operators.skew import lookup
from tallylake.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_punctuation": "".join(sorted(set(punctuation) - set(SYMBOLS))),
}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    *_CHARACTER_CLASSES,
]

# Feature expressions, each with a minimum standard deviation that applies even if a group's MCD subset has no
# variance. Without it, a single digit would be an outlier in a source that mostly has no digits.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_lines / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.18,
    "sqrt(n_echoes / n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.08,
    "sqrt(n_punctuation / word_chars)": 0.04,
}

_NUM_FEATURES = len(FEATURES)
_FEATURE_PAIRS = list(combinations_with_replacement(range(_NUM_FEATURES), 2))
_SLICE_BYTES = 1 << 19
_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.02
# Word count at which sampling noise in the feature ratios equals their variation between long texts.
_NOISY_WORDS = 50


@dataclass(frozen=True)
class QualityConfig:
    support: float = 0.75
    level: float = 0.9999
    min_group: int = 50
    max_steps: int = 20

    def __post_init__(self):
        if not (0.5 <= self.support < 1 and 0 < self.level < 1):
            raise ValueError(
                "support must be at least 0.5 and below 1, and level between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` of
    them in repeated windows. It is then rejected, gets a null distance and is excluded from fitting. Other documents
    are kept if their Mahalanobis ``distance`` from the MCD estimate, fitted on the ``support`` fraction of their group,
    is within the chi-squared quantile ``level``. Distances of short texts are scaled down to allow for sampling noise.

    Feature vectors are deduplicated before fitting, so duplicates cannot dominate an estimate. A (language, source)
    group smaller than ``min_group`` falls back to the estimate for its language, or for the corpus if the language is
    also too small. A null language or source is treated as a regular value. A null or empty text has no words.
    Each row gets its own result regardless of its id, and documents at the same distance are weighted equally in an
    estimate. Other columns are ignored; empty input gives an empty result.
    """
    stats_df = materialize(compute_text_statistics(docs, doc_id()))
    return _add_quality_flags(stats_df, stats_df, config).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their original columns.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them to their quality flags.
    """
    stats_df = materialize(compute_text_statistics(docs))
    return (
        _add_quality_flags(
            compute_text_statistics(docs, struct("*").alias("row")), stats_df, config
        )
        .filter("kept")
        .select("row.*")
    )


def compute_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each row's ``passthrough_cols``, ``lang``, ``source`` and exact ``COUNT_COLUMNS`` over its full text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in any window of ``REPEAT_WINDOW`` words that occurs more than once in the text,
    and ``n_echoes`` counts words equal to the preceding word.
    """
    labels = [col(name).cast("string").alias(name) for name in ("lang", "source")]
    counts = arrow_udf(
        _compute_batch_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )(text())
    # Wrap the UDF in a generator so that Spark evaluates it once instead of again for each filter on the counts.
    return docs.select(*passthrough_cols, *labels, inline_outer(array(counts)))


def chi_squared_quantile(level: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_squared_cdf(middle, dof) < level else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _add_quality_flags(
    stats_df: DataFrame, fit_df: DataFrame, config: QualityConfig
) -> DataFrame:
    """Add quality flags to ``stats_df``, fitting the estimates on ``fit_df``, a materialized copy of the statistics."""
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    features = when(~base_failed, array(*map(expr, FEATURES)))
    valid_df = materialize(
        fit_df.filter(~base_failed)
        .select("lang", "source", features.alias("x"))
        .distinct()
    )

    groups = materialize(_resolve_reference_groups(valid_df, config.min_group))
    members = valid_df.select(explode(array(*_group_hierarchy())).alias("group"), "x")
    members = materialize(
        lookup(members, groups.select("group").distinct(), ["group"], "inner")
    )
    estimates = _fit_robust_covariance(members, config.support, config.max_steps)

    grouped_df = lookup(
        stats_df.withColumns({"base_failed": base_failed, "x": features}),
        groups,
        ["lang", "source"],
        like=fit_df,
    )
    distance = sqrt(
        _squared_mahalanobis_distance()
        * col("n_words")
        / (col("n_words") + _NOISY_WORDS)
    )
    scored_df = lookup(grouped_df, estimates, ["group"], like=members).withColumn(
        "distance", distance
    )
    is_inlier = col("distance") <= math.sqrt(
        chi_squared_quantile(config.level, _NUM_FEATURES)
    )
    return scored_df.withColumn("kept", coalesce(is_inlier, lit(False)))


def _compute_batch_counts(batch: pa.Array) -> pa.Array:
    chunks = []
    for rows in split_text_batches(
        [pa.record_batch({"text": batch})], _SLICE_BYTES, row_bytes=256
    ):
        texts = rows["text"]
        words, n_words = split_words(texts)
        counts = {
            "n_words": n_words,
            "word_chars": np.diff(
                bounds(pc.utf8_length(words).to_numpy())[bounds(n_words)]
            ),
            **_line_counts(texts),
            **_word_repeat_counts(words, n_words),
            **_character_counts(texts),
        }
        chunks.append(
            pa.StructArray.from_arrays(
                [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
            )
        )
    return pa.concat_arrays(chunks)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    n_lines = list_lengths(lines_by_doc)
    line_codes = _factorize_pairs(
        parent_indices(n_lines), lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return {
        "n_lines": n_lines,
        "n_dup_lines": count_by_run(is_duplicate & has_word, n_lines),
    }


def _word_repeat_counts(words: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    word_codes = _factorize_pairs(
        parent_indices(n_words), words.dictionary_encode().indices.to_numpy()
    )
    starts = window_starts(n_words, REPEAT_WINDOW)
    windows = reduce_windows(word_codes, REPEAT_WINDOW, _factorize_pairs)[starts]
    is_repeated = window_coverage_mask(
        starts[np.bincount(windows)[windows] > 1], REPEAT_WINDOW, len(words)
    )
    equals_previous = np.diff(word_codes, prepend=-1) == 0
    return {
        "n_repeat_words": count_by_run(is_repeated, n_words),
        "n_echoes": count_by_run(equals_previous, n_words),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * 256, pc.binary_length(texts).to_numpy())
        + text_bytes
    )
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair from two 32-bit arrays, in order of first appearance."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _group_hierarchy() -> list[Column]:
    """Return a row's group keys at the (language, source), language and corpus levels."""
    return [to_json(array("lang", "source")), to_json(array("lang")), lit("[]")]


def _resolve_reference_groups(valid_df: DataFrame, min_group: int) -> DataFrame:
    """Map each (language, source) to its most specific ``group`` with at least ``min_group`` rows, else the corpus."""
    sizes = valid_df.groupBy("lang", "source").count()
    lang_sizes = sizes.groupBy(col("lang").alias("language")).agg(
        F.sum("count").alias("in_language")
    )
    source_key, lang_key, corpus_key = _group_hierarchy()
    group_key = (
        when(col("count") >= min_group, source_key)
        .when(col("in_language") >= min_group, lang_key)
        .otherwise(corpus_key)
    )
    sizes = sizes.join(lang_sizes, col("lang").eqNullSafe(col("language")))
    return sizes.select("lang", "source", group_key.alias("group"))


def _fit_robust_covariance(
    members: DataFrame, support: float, max_steps: int
) -> DataFrame:
    """Fit each group's ``centre`` and ``whitening`` matrix.

    Starts from the medians and iterates until all groups converge or ``max_steps`` is reached.
    """
    min_stddevs = np.array(list(FEATURES.values()))
    initial_cols = {
        "whitening": lit(np.diag(1 / min_stddevs).ravel()),
        "log_determinant": lit(math.inf),
    }
    estimates = materialize(_approximate_medians(members).withColumns(initial_cols))

    # Consistency correction: truncating a normal distribution to its central fraction scales its covariance by this.
    consistency_factor = (
        _chi_squared_cdf(
            chi_squared_quantile(support, _NUM_FEATURES), _NUM_FEATURES + 2
        )
        / support
    )
    distance_bin = floor(
        log2(_squared_mahalanobis_distance() + 1e-3) * _BINS_PER_DOUBLING
    ).alias("ring")
    terms = [
        "1D",
        *(f"x[{axis}]" for axis in range(_NUM_FEATURES)),
        *(f"x[{row}] * x[{column}]" for row, column in _FEATURE_PAIRS),
    ]
    moments = expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
        "moments"
    )
    schema = "group string, centre array<double>, whitening array<double>, log_determinant double, gain double"
    for _ in range(max_steps):
        binned_df = (
            lookup(members, estimates, ["group"])
            .groupBy("group", "log_determinant", distance_bin)
            .agg(moments)
        )
        next_estimates = binned_df.groupBy("group").applyInArrow(
            lambda bins: _run_concentration_step(
                bins, support, consistency_factor, min_stddevs
            ),
            schema,
        )
        estimates = materialize(next_estimates)
        if estimates.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return estimates


def _approximate_medians(members: DataFrame) -> DataFrame:
    """Return each group's feature medians as ``centre``, using a histogram of values rounded to two decimals."""
    values = members.select("group", posexplode("x").alias("axis", "value"))
    counts = values.groupBy(
        "group", "axis", (rint(100 * col("value")) / 100).alias("value")
    ).count()
    medians = (
        expr(f"percentile(value, 0.5, count) FILTER (WHERE axis = {axis})")
        for axis in range(_NUM_FEATURES)
    )
    return counts.groupBy("group").agg(array(*medians).alias("centre"))


def _run_concentration_step(
    bins: pa.Table, support: float, consistency_factor: float, min_stddevs: np.ndarray
) -> pa.Table:
    """Compute a group's next estimate from the moments of its few hundred distance bins, taking the closest first."""
    moments = flat(bins.sort_by("ring")["moments"]).reshape(len(bins), -1)
    counts = moments[:, 0]
    support_size = math.ceil(support * counts.sum())
    means = (
        ((support_size - np.cumsum(counts) + counts) / counts).clip(0, 1)
        @ moments
        / support_size
    )
    centre = means[1 : _NUM_FEATURES + 1]
    second_moments = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    rows, columns = zip(*_FEATURE_PAIRS)
    second_moments[rows, columns] = second_moments[columns, rows] = means[
        _NUM_FEATURES + 1 :
    ]
    cholesky_factor = np.linalg.cholesky(
        (second_moments - np.outer(centre, centre)) / consistency_factor
        + np.diag(min_stddevs**2)
    )
    log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
    return pa.table(
        {
            "group": bins["group"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "gain": [bins["log_determinant"][0].as_py() - log_determinant],
        }
    )


def _squared_mahalanobis_distance() -> Column:
    def build_whitening_sql(row: int) -> str:
        return " + ".join(
            f"whitening[{row * _NUM_FEATURES + axis}] * (x[{axis}] - centre[{axis}])"
            for axis in range(row + 1)
        )

    return expr(
        " + ".join(
            f"pow({build_whitening_sql(row)}, 2)" for row in range(_NUM_FEATURES)
        )
    )
