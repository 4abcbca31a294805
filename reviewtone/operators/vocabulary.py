"""Vocabulary statistics for a corpus. Inputs have a ``terms`` column.

Occurrences are aggregated by term first, so a frequent term shuffles only one row per map task,
and each distinct term is hashed only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    zeroifnull,
)

from reviewtone.frames import create_local_df
from reviewtone.functions.labels import CLASS_NAMES, class_counts
from reviewtone.functions.numbers import ratio
from reviewtone.model import DEFAULT_NUM_FEATURES
from reviewtone.operators.features import with_bucket
from reviewtone.operators.ranking import top_per_group


def term_occurrences(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term``."""
    terms = df.select(explode_outer("terms").alias("term")).filter("term IS NOT NULL")
    return terms.groupBy("term").agg(count("*").alias("occurrences"))


def hash_collisions(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute hash collision statistics over the distinct terms for each feature vector width."""
    vocabulary = term_occurrences(df).select("term")
    for width in widths:
        vocabulary = with_bucket(vocabulary, width, out=str(width))
    bucket_sizes = (
        vocabulary.unpivot([], [str(width) for width in widths], "width", "bucket")
        .groupBy(col("width").cast("int").alias("num_features"), "bucket")
        .agg(count("*").alias("terms"))
        .drop("bucket")
    )
    zero_counts = create_local_df(
        df.sparkSession,
        [(width, 0) for width in widths],
        "num_features int, terms bigint",
    )
    terms = col("terms")
    return (
        bucket_sizes.unionByName(zero_counts)
        .groupBy("num_features")
        .agg(
            F.sum(terms).alias("vocabulary"),
            count_if(terms > 0).alias("used_buckets"),
            F.sum(when(terms > 1, terms).otherwise(0)).alias("colliding_terms"),
            F.max(terms).alias("largest_bucket"),
        )
    )


def typical_terms(examples: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` terms per label, ranked by smoothed document frequency relative to the other labels."""
    per_term = (
        examples.select("label", explode(array_distinct("terms")).alias("term"))
        .filter("term != ''")
        .groupBy("term")
        .agg(*class_counts("label"))
    )
    per_label = (
        per_term.select("*", posexplode(array(*CLASS_NAMES)).alias("code", "in_label"))
        .filter("in_label > 0")
        .selectExpr(
            "*",
            "double(code) AS label",
            "negative + neutral + positive - in_label AS elsewhere",
        )
        .withColumn("ratio", expr("(in_label + 1) / (elsewhere + 1)"))
    )
    ranked = top_per_group(
        per_label, "label", [desc("ratio"), desc("in_label"), "term"], n
    )
    return ranked.select("label", "rank", "term", "in_label", "elsewhere", "ratio")


def feature_drift(
    corpus: DataFrame,
    incoming: DataFrame,
    period: str,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Measure how far the term distribution of ``incoming`` drifts from the corpus in each non-null ``period``.

    ``unseen_share`` is the share of term occurrences that are out of vocabulary. ``distance`` is the total
    variation distance between the two distributions over buckets, which is one minus their overlap.

    The corpus is unioned in with a null period, so both inputs are read once and no join is needed. Each
    window covers the periods of one term or bucket, or the buckets of one period.
    """
    documents = incoming.select(period, "terms").unionByName(
        corpus.select("terms"), allowMissingColumns=True
    )
    in_corpus = isnull(period)
    occurrences = col("occurrences")
    per_term = (
        documents.select(period, posexplode_outer("terms").alias("position", "term"))
        .groupBy(period, coalesce("term", lit("")).alias("term"))
        .agg(
            count("position").alias("occurrences"),
            count_if(zeroifnull("position") == 0).alias("messages"),
        )
        .withColumn(
            "known",
            bool_or(in_corpus & (occurrences > 0)).over(Window.partitionBy("term")),
        )
        .withColumn("unseen", when(col("known"), 0).otherwise(occurrences))
    )
    sums = [F.sum(name).alias(name) for name in ("messages", "occurrences", "unseen")]
    per_bucket = (
        with_bucket(per_term, num_features)
        .groupBy(period, "bucket")
        .agg(*sums)
        .withColumn(
            "share",
            ratio(occurrences, F.sum(occurrences).over(Window.partitionBy(period))),
        )
        .withColumn(
            "corpus_share",
            F.max(when(in_corpus, col("share"))).over(Window.partitionBy("bucket")),
        )
    )
    overlap = F.sum(least("share", zeroifnull("corpus_share")))
    per_period = per_bucket.groupBy(period).agg(
        *sums, greatest(1 - overlap, lit(0.0)).alias("distance")
    )
    corpus_has_terms = bool_or(in_corpus & (occurrences > 0)).over(Window.partitionBy())
    return per_period.select(
        period,
        "messages",
        occurrences.alias("term_count"),
        ratio("unseen", occurrences).alias("unseen_share"),
        when(corpus_has_terms & (occurrences > 0), col("distance")).alias("distance"),
    ).filter(~in_corpus)


def frequent_terms(df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate which non-empty terms make up at least ``min_share`` of all occurrences, in one pass and fixed memory.

    A frequent-items sketch overestimates a count by less than a quarter of ``min_share`` of the total.
    Per-task sketches are merged in two stages, so that no task has to read all of them.
    """
    max_tracked = int(15 / min_share)
    top_k = int(2 / min_share)
    terms = df.select(explode_outer("terms").alias("term")).filter("term != ''")
    partial_sketches = terms.groupBy(pmod(spark_partition_id(), lit(512))).agg(
        expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
        count("*").alias("terms"),
    )
    # Without a grouping key, tasks that have no rows would emit empty sketches, which Spark cannot merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("terms").alias("total_terms"),
    )
    estimates = merged.select(inline("top").alias("term", "occurrences"), "total_terms")
    return estimates.filter(col("occurrences") >= col("total_terms") * min_share)


def length_quantiles(examples: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Compute quantiles of the number of ``words`` for each label.

    Lengths are small integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    label_window = Window.partitionBy("label")
    histogram = examples.groupBy(
        "label", size("words").cast("bigint").alias("token_count")
    ).count()
    cumulative = histogram.withColumns(
        {
            "examples": F.sum("count").over(label_window),
            "reached": F.sum("count").over(label_window.orderBy("token_count")),
        }
    )
    target_rank = greatest(ceil(col("quantile") * col("examples")), lit(1))
    return (
        cumulative.withColumn(
            "quantile", explode(lit([float(quantile) for quantile in quantiles]))
        )
        .filter(target_rank.between(expr("reached - count + 1"), col("reached")))
        .select("label", "quantile", "examples", "token_count")
    )
