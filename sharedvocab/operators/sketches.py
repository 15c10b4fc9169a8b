"""Approximate counting: distinct words, vocabulary similarity and heavy hitters.

These avoid shuffling the vocabulary. Distinct counts, similarities and frequent
words use mergeable sketches built per task; for the top shared words, tokens are
pre-filtered inside each task, so only locally frequent words leave it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word is kept by a task when it holds at least this share of the task's tokens.
LOCAL_SHARE = 1e-4
# Tasks that merge the sketches of all others before the last step.
MERGING_TASKS = 64


def frequent_words(words: DataFrame, min_share: float = 1e-3, error: float = 1e-4,
                   word_col: str = "word") -> DataFrame:
    """(word, est_cnt) for every word holding at least ``min_share`` of all rows.

    Each task keeps a frequent-items sketch of bounded size, and the sketches are
    merged in two steps. An estimate exceeds the true count by less than
    ``error * N``. Words whose estimate reaches ``min_share * N`` are returned: every
    word at or above ``min_share`` is among them, and none below ``min_share - error`` is.
    """
    tracked = ceil(3.5 / error)  # a sketch that tracks m items errs by less than 3.5 / m of all rows
    most = ceil(1 / (min_share - error))
    merged = (
        words.where(F.col(word_col).isNotNull())
        .select(F.col(word_col).alias("word"), F.pmod(F.spark_partition_id(), F.lit(MERGING_TASKS)).alias("task"))
        .groupBy("task").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("rows"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("rows").alias("rows"))
    )
    found = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("f"), "rows")
    return found.where(F.col("f.count") >= min_share * F.col("rows")).select(
        F.col("f.item").alias(word_col), F.col("f.count").cast("double").alias("est_cnt"))


def vocabulary_size(tokens: DataFrame, group_cols: list[str], rsd: float = 0.01) -> DataFrame:
    """(*groups, est_words): HyperLogLog estimate of distinct words per group."""
    return tokens.groupBy(*group_cols).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("est_words"))


def theta_sketches(tokens: DataFrame, group_cols: list[str], lg_entries: int = 14) -> DataFrame:
    """(*groups, sketch): a Theta sketch of the distinct words of each group."""
    return tokens.groupBy(*group_cols).agg(F.theta_sketch_agg("word", lg_entries).alias("sketch"))


def estimated_jaccard(sketch_a, sketch_b, lg_entries: int = 14):
    """Jaccard estimate of two Theta sketches; 0 when one is missing, null when both are."""
    inter = F.theta_sketch_estimate(F.theta_intersection(sketch_a, sketch_b))
    union = F.theta_sketch_estimate(F.theta_union(sketch_a, sketch_b, lg_entries))
    return (
        F.when(sketch_a.isNull() & sketch_b.isNull(), F.lit(None).cast("double"))
        .when(sketch_a.isNull() | sketch_b.isNull(), F.lit(0.0))
        .otherwise(inter.cast("double") / union.cast("double"))
    )


def _local_side_frequent(share: float):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        partial = []
        total = 0

        def fold(tables):
            merged = pa.concat_tables(tables).group_by("word").aggregate([("l", "sum"), ("r", "sum")])
            return merged.select(["word", "l_sum", "r_sum"]).rename_columns(["word", "l", "r"])

        for batch in batches:
            if batch.num_rows == 0:
                continue
            total += batch.num_rows
            side = batch.column(0)
            table = pa.table({
                "word": batch.column(1),
                "l": pc.cast(pc.equal(side, 1), pa.int64()),
                "r": pc.cast(pc.equal(side, 2), pa.int64()),
            })
            partial.append(fold([table]))
            if len(partial) >= 64:
                partial = [fold(partial)]
        if total == 0:
            return
        counts = fold(partial)
        kept = counts.filter(pc.greater_equal(pc.add(counts["l"], counts["r"]), pa.scalar(share * total)))
        out = pa.table({"word": kept["word"].cast(pa.string()), "l": kept["l"].cast(pa.int64()),
                        "r": kept["r"].cast(pa.int64())})
        out = pa.concat_tables([out, pa.table({"word": pa.array([None], pa.string()),
                                               "l": pa.array([total], pa.int64()),
                                               "r": pa.array([0], pa.int64())})])
        yield from out.to_batches()

    return run


def approximate_shared_top(side_tokens: DataFrame, n: int = 20, local_share: float = LOCAL_SHARE,
                           slack: float = 0.02, variant: str = "total") -> DataFrame:
    """(rnk, word, est_cnt): the top ``n`` shared words by left plus right (or left) occurrences.

    ``variant`` is ``total`` (score left plus right) or ``left`` (score left
    occurrences only); the tokens' tokenizer is the caller's choice.

    1. Each task counts its (side, word) tokens and keeps the words holding at
       least ``local_share`` of its tokens, so a word's summed estimate
       undercounts its score by less than ``local_share * N``. Only these
       locally frequent words are shuffled.
    2. Words seen on both sides are certainly shared; the ``n``-th best of
       their estimates is a lower bound ``b`` of the true ``n``-th score.
       Any word scoring at least ``(1 - slack) * b`` has an estimate above
       ``(1 - slack) * b - local_share * N``, which bounds the candidates.
    3. The candidates (a small, size-checked broadcast) are recounted exactly
       in a second scan, and the top ``n`` is taken from exact counts.

    When the bound cannot be established (fewer than ``n`` certainly shared
    words, or an error bound too wide for the data), the exact ranking is
    computed instead.
    """
    from sharedvocab.operators.broadcast import broadcast_if_bounded
    from sharedvocab.operators.counts import shared_side_counts
    from sharedvocab.operators.ranking import top_n

    def scored(df: DataFrame, left: str, right: str) -> DataFrame:
        value = F.col(left) + F.col(right) if variant == "total" else F.col(left)
        return df.withColumn("score", value)

    if variant not in ("total", "left"):
        raise ValueError(f"unknown variant {variant!r}; use 'total' or 'left'")
    tokens = side_tokens.select("side", "word")
    local = tokens.mapInArrow(_local_side_frequent(local_share), "word string, l long, r long")
    merged = local.groupBy("word").agg(F.sum("l").alias("l"), F.sum("r").alias("r")).checkpoint(eager=True)
    total = merged.where(F.col("word").isNull()).select(F.sum("l")).first()[0] or 0
    estimates = scored(merged.where(F.col("word").isNotNull()), "l", "r")
    sure = estimates.where((F.col("l") > 0) & (F.col("r") > 0))
    bound_row = sure.select("score").orderBy(F.col("score").desc()).limit(max(n, 0)) \
        .agg(F.count(F.lit(1)).alias("k"), F.min("score").alias("b")).first()
    threshold = None
    if n > 0 and bound_row.k == n:
        threshold = (1 - slack) * bound_row.b - local_share * total

    def exact_top(rows: DataFrame) -> DataFrame:
        counted = scored(shared_side_counts(rows), "c_left", "c_right").select("word", F.col("score").alias("cnt"))
        return top_n(counted, n).select("rnk", "word", F.col("cnt").cast("double").alias("est_cnt"))

    if threshold is None or threshold <= 0:
        return exact_top(tokens)
    candidates = broadcast_if_bounded(estimates.where(F.col("score") >= threshold).select("word"))
    return exact_top(tokens.join(candidates, "word", "left_semi"))
