"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Documents of one language and source resemble each other. Per group, the minimum
covariance determinant method finds the centre and spread of the tightest share of the
documents: starting from medians, it keeps the closest documents, takes their mean and
covariance, measures all documents again and repeats. Junk has no part in these
estimates, however much of it there is, and a document far from its group is rejected.

All steps are aggregates over small vectors, so a group of any size combines on the map
side, and the estimates stay in a table with one row for each group.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.llm.columns import BLANKS, let, split_words, upto, word_grams
from tableworks.llm.groups import attach, is_small
from tableworks.session import shared_dir

WINDOW = 5
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
DIMS = range(len(FEATURES))
PAIRS = list(combinations_with_replacement(DIMS, 2))
# Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.357
# Standard deviation that each feature has at least, on its transformed scale. Most documents repeat
# nothing, so the closest ones show no spread there; a quoted or repeated line is still ordinary.
SPREAD = (0.05, 0.04, 0.15, 0.15)


def keys() -> dict[str, Column]:
    """What a verdict depends on: the text, and its language and source."""
    return {"text_key": F.md5(F.coalesce(F.col("text"), F.lit(""))), "part": F.to_json(F.struct("lang", "source"))}


def repeated_words(grams: Column) -> Column:
    """How many words stand in a window whose hash occurs at least twice in ``grams``."""

    def covered(pairs: Column) -> Column:
        same = lambda k, j: F.coalesce(F.get(pairs, k)["h"] == F.get(pairs, j)["h"], F.lit(False))
        twice = F.filter(upto(F.size(pairs)), lambda k: same(k, k + 1) | (F.when(k > 0, same(k, k - 1)).otherwise(False)))
        starts = F.sort_array(F.transform(twice, lambda k: F.get(pairs, k)["at"]))
        gaps = let(starts, lambda s: F.transform(s, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    detail = let(F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), covered)
    return F.when(F.size(F.array_distinct(grams)) < F.size(grams), detail).otherwise(0)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_counts": let(split_words(text, BLANKS), lambda w: F.struct(F.size(w).alias("words"), let(word_grams(w, WINDOW), repeated_words).alias("repeated"))),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
    }


def squared_distance(x: list[Column], mean: list[Column], cov: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor of ``cov``."""
    root: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i in DIMS:
        for j in range(i + 1):
            rest = cov[j, i]
            for k in range(j):
                rest = rest - root[i, k] * root[j, k]
            root[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / root[j, j]
        left = x[i] - mean[i]
        for k in range(i):
            left = left - root[i, k] * solved[k]
        solved.append(left / root[i, i])
    total = F.lit(0.0)
    for z in solved:
        total = total + z * z
    return total


def measured(vectors: DataFrame, estimates: DataFrame, few: bool) -> DataFrame:
    """``vectors`` with each row's squared distance from its group's centre."""
    distance = squared_distance([F.col(f) for f in FEATURES], [F.col(f"mean{i}") for i in DIMS], {p: F.col("cov%d%d" % p) for p in PAIRS})
    return attach(vectors, estimates, "part", "doc_id", few).withColumn("distance", distance)


def robust_estimates(vectors: DataFrame, share: float, steps: int, prior_rows: int, few: bool) -> DataFrame:
    """Centre and covariance of the tightest ``share`` of each ``part``, one row for each part.

    ``SPREAD`` is added to the variances, and covariances of few rows count for less (by
    ``prior_rows``), which keeps them usable for parts with few or constant rows.
    """
    middle = vectors.groupBy("part").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"mean{i}") for i, f in enumerate(FEATURES)])
    estimates = middle.select("*", *[F.lit(SPREAD[i] ** 2 if i == j else 0.0).alias(f"cov{i}{j}") for i, j in PAIRS]).checkpoint()
    for _ in range(steps):
        rows = measured(vectors, estimates, few).select("doc_id", "part", *FEATURES, "distance")
        limits = rows.groupBy("part").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        sums = (
            attach(rows, limits, "part", "doc_id", few)
            .where(F.col("distance") <= F.col("limit"))
            .groupBy("part")
            .agg(F.count("*").alias("n"), *[F.avg(f).alias(f"mean{i}") for i, f in enumerate(FEATURES)], *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in PAIRS])
        )
        blend = lambda i, j: F.col("n") * F.col(f"c{i}{j}") / (F.col("n") + prior_rows) + (SPREAD[i] ** 2 if i == j else 0.0)
        estimates = sums.select("part", *[f"mean{i}" for i in DIMS], *[blend(i, j).alias(f"cov{i}{j}") for i, j in PAIRS]).checkpoint()
    # The closest share has less spread than the whole: scale by the median distance, never below one.
    scale = measured(vectors, estimates, few).groupBy("part").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return estimates.join(scale, "part")


def judge_quality(docs: DataFrame, limit: float = 25.0, share: float = 0.75, steps: int = 4, prior_rows: int = 30) -> DataFrame:
    """Text statistics and a verdict for each row of ``docs(doc_id, text, lang, source)``.

    ``base_failed``: under 10 words, or over a fifth of the words stand in five-word
    windows that repeat within the text. Of the others, ``kept`` holds for those whose
    squared robust distance from their language and source is at most ``limit`` (one ordinary
    document in 20,000 is beyond 25 if the features are normally distributed).

    Null texts count as empty and fail; null languages and sources form groups of their
    own. Equal rows get equal verdicts, and other columns are ignored. ``text_key`` and ``part``
    in the result identify the text and its group.
    """
    spark = docs.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    counts = text_statistics(F.col("text"))
    stats = (
        docs.select("doc_id", *[c.alias(n) for n, c in (keys() | counts).items()])
        .select(
            "doc_id", "text_key", "part", "word_chars", "n_symbols",
            F.col("word_counts.words").cast("long").alias("n_words"), F.col("line_counts.lines").alias("n_lines"),
            F.col("line_counts.repeated").cast("long").alias("n_dup_lines"), F.col("word_counts.repeated").cast("long").alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .checkpoint()
    )
    # Shares are taken over somewhat more than the text, or else short texts scatter more than long ones.
    usual = stats.where(~F.col("base_failed")).groupBy("part").agg((F.sum("word_chars") / F.sum("n_words")).alias("usual")).checkpoint()
    few = is_small(usual, F.lit(2 * len(PAIRS)))
    share_of = lambda part, whole, more: F.sqrt(F.col(part) / (F.col(whole) + more))
    vectors = (
        attach(stats.where(~F.col("base_failed")), usual, "part", "doc_id", few)
        .withColumns(
            {
                "word_length": F.log((F.col("word_chars") + 50 * F.col("usual")) / (F.col("n_words") + 50)),
                "symbols": share_of("n_symbols", "word_chars", 200),
                "repeated_lines": share_of("n_dup_lines", "n_lines", 10),
                "repeated_words": share_of("n_repeat_words", "n_words", 50),
            }
        )
        .drop("usual")
    )
    distances = measured(vectors, robust_estimates(vectors, share, steps, prior_rows, few), few)
    judged = distances.select(*stats.columns, *FEATURES, (F.col("distance") / F.col("scale")).alias("distance"))
    failed = stats.where("base_failed").select("*", *[F.lit(None).cast("double").alias(f) for f in (*FEATURES, "distance")])
    return judged.unionByName(failed).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    good = judge_quality(docs).where("kept").select("text_key", "part").distinct()
    return docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in keys().items()]).join(good, ["text_key", "part"], "left_semi").select("row.*")
