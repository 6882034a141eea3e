"""Fit per-language cross-entropy thresholds for rejecting texts as an unknown language.

The cross-entropy of a language's texts varies around its median for two reasons: topic differences
between texts, which are independent of length, and word-level sampling noise, which shrinks with
length. The variance for ``n`` characters is therefore ``between + within / n``. The threshold is a
fixed number of standard deviations above the median, regardless of the number of texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts above this cross-entropy are always rejected, regardless of length or threshold uncertainty.
MAX_ENTROPY_BITS = 8.0
# Histogram bins for held-out texts: width in bits per character, and ratio between length bins.
RESOLUTION_BITS = 0.02
LENGTH_RATIO = 1.25
# Per-language variances are shrunk towards the pooled estimate, weighted as this many texts.
POOLED_TEXTS = 100
# Relative deviation of one pseudo-observation, since a small sample may show no variance by chance.
PRIOR_SIGMA = 0.05
# Clip deviations at this many robust standard deviations to limit the influence of outliers.
OUTLIER_SIGMAS = 10

# Ratio of standard deviation to median absolute deviation for a normal distribution.
_MAD_SCALE = 1.4826


@dataclass(frozen=True)
class RejectionThreshold:
    """A language's median cross-entropy and the two components of the squared margin above it.

    The defaults represent an uncalibrated language, so the margin is unbounded.
    """

    centre: float = 0.0
    between: float = math.inf
    within: float = 0.0

    def bits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum accepted cross-entropy for each text length, given in characters."""
        margin = np.sqrt(self.between + self.within / np.maximum(lengths, 1))
        return np.minimum(self.centre + margin, MAX_ENTROPY_BITS)


def fit_rejection_thresholds(
    scored_df: DataFrame, false_rejection_rate: float
) -> dict[str, RejectionThreshold]:
    """Fit a threshold per ``lang`` from the ``length`` and ``cross_entropy`` of held-out texts.

    Rows marked ``is_opening`` represent a text's first words. They estimate the variance of short
    texts, even if the corpus has none. Only a histogram is collected to the driver.
    """
    length_bin = F.round(F.log(LENGTH_RATIO, "length")).alias("size")
    entropy_bin = F.floor(F.col("cross_entropy") / RESOLUTION_BITS).alias("level")
    histogram = (
        scored_df.groupBy("lang", "is_opening", length_bin, entropy_bin)
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    ).to_pandas()
    languages = sorted(set(histogram["lang"][~histogram["is_opening"]]))
    if not languages:
        return {}
    histogram = histogram[histogram["lang"].isin(languages)]
    lang_ids = (
        histogram["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    )
    lengths = LENGTH_RATIO ** histogram["size"].to_numpy()
    bits = (histogram["level"].to_numpy() + 0.5) * RESOLUTION_BITS
    opening_counts = (histogram["count"] * histogram["is_opening"]).to_numpy()
    text_counts = histogram["count"].to_numpy() - opening_counts

    def smoothed_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(lang_ids, values * weights)
        counts = np.bincount(lang_ids, weights)
        return (sums + POOLED_TEXTS * sums.sum() / counts.sum()) / (
            counts + POOLED_TEXTS
        )

    medians = np.array(
        [
            _weighted_median(bits[lang_ids == i], text_counts[lang_ids == i])
            for i in range(len(languages))
        ]
    )
    # Normalise deviations by the median so that they are comparable across languages.
    squared_deviations = (bits / medians[lang_ids] - 1) ** 2
    prior_var = PRIOR_SIGMA**2 / text_counts.sum()
    within_var = smoothed_mean(squared_deviations * lengths, opening_counts)
    sampling_var = within_var[lang_ids] / lengths
    robust_var = (
        _MAD_SCALE**2 * _weighted_median(squared_deviations, text_counts)
        + prior_var
        + sampling_var
    )
    # Longer texts are more informative about the between-text variance, so they get more weight.
    weights = text_counts * (robust_var.min() / robust_var) ** 2
    excess_var = (
        np.minimum(squared_deviations, OUTLIER_SIGMAS**2 * robust_var) - sampling_var
    )
    median_error_var = 1 / np.bincount(lang_ids, text_counts / robust_var)
    between_var = (
        np.maximum(smoothed_mean(excess_var, weights), 0) + prior_var + median_error_var
    )
    scales = (_t_critical_value(false_rejection_rate) * medians) ** 2
    threshold_params = np.column_stack(
        [medians, scales * between_var, scales * within_var]
    ).tolist()
    return {
        lang: RejectionThreshold(*params)
        for lang, params in zip(languages, threshold_params)
    }


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_counts = np.cumsum(counts[order])
    return values[order][
        np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2, "right")
    ]


def _t_critical_value(alpha: float) -> float:
    """Return the upper-tail ``alpha`` critical value of Student's t with three degrees of freedom.

    The heavy tail accounts for texts that contain names, keys and quotations.
    """
    angles = np.linspace(math.pi / 2, 0, 10_000)
    tail_probs = 0.5 - (angles + np.sin(2 * angles) / 2) / math.pi
    return math.sqrt(3) * math.tan(np.interp(alpha, tail_probs, angles))
