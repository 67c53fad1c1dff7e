"""Mix sources with weights that vary during training, using only native Spark expressions.

Training progress runs from 0 to 1, and each source has a weight schedule over that range. The area
under the schedule determines the source's share of the mix. Its running integral is the source's
cumulative demand: the number of words needed from it so far. A document's position is the progress
at which that demand reaches the document's midpoint.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywise.llm.frames import add_row_numbers, read_corpus, unique_column_name
from countywise.llm.words import word_count
from countywise.operators.sizing import broadcast_if_small, get_shuffle_partitions
from countywise.storage.scratch import materialize

MAX_EPOCHS = 3
_CYCLE_WEIGHTS = (1.0, 2.0, 3.0)
# Split each source into this many slices per task so that a large source does not cause skew.
_SLICES_PER_TASK = 8


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled size and training positions for source weights 1, 2, 3."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_curriculum(
        doc_sizes, cycling_schedules(doc_sizes), "plan", size=F.col("size")
    )
    mix_df = plan_df.select("doc_id", "plan.*", "source")
    return mix_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def cycling_schedules(docs: DataFrame) -> DataFrame:
    """Build linear schedules with equal initial weights and mean weights cycling through 1, 2, 3.

    Weights are assigned to sources in code point order, with the null source last.
    """
    sources = materialize(docs.select("source").distinct())
    ranked_df = add_row_numbers(sources, [F.col("source").asc_nulls_last()], "rank")
    mean = F.get(
        F.lit(list(_CYCLE_WEIGHTS)), (F.col("rank") % len(_CYCLE_WEIGHTS)).cast("int")
    )
    initial = F.lit(min(_CYCLE_WEIGHTS))
    return ranked_df.select(
        "source", F.array(initial, 2 * mean - initial).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    name: str = "plan",
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add a struct ``name`` with ``size``, ``source_size``, ``target``, ``taken``, ``positions``.

    ``schedules`` has one row per ``source``. Its ``weights`` are evenly spaced from the start of
    training to the end and linearly interpolated; a single weight is constant. ``budget`` is the
    total size of the mix and defaults to the size of all documents. Each source's target is capped
    at ``max_epochs`` times its size, and the excess is redistributed to other sources by weight.

    Each source is read in a deterministic random order, repeating until its target is met. Only
    whole documents are sampled, with one entry in ``positions`` per copy, so a source deviates from
    its target by at most half a document.

    ``size`` defaults to the word count. Empty and null texts have size 0 and get no position. A
    null source is treated as a regular source. Missing schedules and null or negative weights count
    as 0. Duplicate rows count as separate documents. An existing column ``name`` is replaced and
    all other columns are preserved. Texts are never truncated. Empty input produces empty output.
    """
    doc_col = unique_column_name(docs, "doc")
    slice_col = unique_column_name(docs, "part")
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    slice_bits = (_SLICES_PER_TASK * get_shuffle_partitions(docs)).bit_length()
    slice_id = F.shiftright(doc_hash, 64 - slice_bits)
    fields = size.alias("size"), doc_hash.alias("draw"), slice_id.alias("slice")
    sized_df = docs.withColumn(doc_col, F.struct("source", *fields))

    slices = sized_df.groupBy(f"{doc_col}.source", f"{doc_col}.slice").agg(
        F.sum(f"{doc_col}.size").alias("size")
    )
    slices = _add_slice_offsets_and_demand(
        materialize(slices), schedules, budget, max_epochs
    )
    doc, slice_info = F.col(doc_col), F.col(slice_col)
    window = Window.partitionBy(doc.source, doc.slice).orderBy(doc.draw, doc.size)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined_df = sized_df.withColumn(
        doc_col, doc.withField("end", F.sum(doc.size).over(window))
    ).join(
        broadcast_if_small(slices).select(F.struct("*").alias(slice_col)),
        doc.source.eqNullSafe(slice_info.source) & (doc.slice == slice_info.slice),
    )

    midpoint = slice_info.start + doc.end - doc.size / 2
    midpoints = F.array(
        *[midpoint + epoch * slice_info.source_size for epoch in range(max_epochs)]
    )
    sampled = F.filter(
        midpoints, lambda offset: (offset < slice_info.target) & (doc.size > 0)
    )
    positions = F.transform(
        sampled, lambda offset: _progress_at(offset / slice_info.target, slice_info)
    )
    plan = F.struct(
        doc.size.alias("size"),
        slice_info.source_size.alias("source_size"),
        slice_info.target.alias("target"),
        (doc.size * F.size(sampled)).alias("taken"),
        positions.alias("positions"),
    )
    return joined_df.withColumn(name, plan).drop(*{doc_col, slice_col} - {name})


def apply_curriculum(docs: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Return one row per document copy sampled by ``plan_curriculum``, sorted by position."""
    plan_col = unique_column_name(docs, "plan")
    plan_df = plan_curriculum(docs, schedules, plan_col, **options)
    exploded_df = plan_df.withColumn(plan_col, F.explode(f"{plan_col}.positions"))
    return exploded_df.orderBy(plan_col, "doc_id").drop(plan_col)


def _add_slice_offsets_and_demand(
    slices: DataFrame, schedules: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each slice's start offset within its source, plus the source's schedule and target."""
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(
        sources, schedules.groupBy("source").agg(F.max("weights").alias("weights"))
    )
    sources = materialize(_integrate_schedules(sources))
    cap = max_epochs * F.col("source_size")
    target = F.least(
        _solve_words_per_weight(sources, cap, budget) * F.col("weight"), cap
    )
    sources = sources.withColumn(
        "target", F.when(F.col("weight") > 0, target).otherwise(0.0)
    )
    end_offset = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    slices = slices.select(
        "source", "slice", (end_offset - F.col("size")).alias("start")
    )
    return materialize(_join_on_source(slices, broadcast_if_small(sources)))


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "same_source")
    return df.join(sources, F.expr("source <=> same_source"), "left").drop(
        "same_source"
    )


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add the schedule's cumulative ``areas`` (trapezoidal rule) and its mean ``weight``."""
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant = F.array_repeat(F.coalesce(F.get(clamped, 0), F.lit(0.0)), 2)
    sources = sources.withColumn(
        "weights", F.when(F.size(clamped) > 1, clamped).otherwise(constant)
    )

    def integrate_up_to(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice("weights", 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (F.get("weights", 0) + weight) / 2

    sources = sources.withColumn("areas", F.transform("weights", integrate_up_to))
    return sources.withColumn(
        "weight", F.element_at("areas", -1) / (F.size("areas") - 1)
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, budget: float | None
) -> float:
    """Find the words per unit weight that meet the budget under source caps, by water-filling."""
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * F.col("weight") >= cap
        totals = sources.agg(
            F.count_if(is_capped).alias("capped"),
            F.sum("source_size").alias("size"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("caps"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if totals.capped == num_capped or not totals.weight:
            return words_per_weight
        remaining = (totals.size if budget is None else budget) - totals.caps
        words_per_weight = max(words_per_weight, remaining / totals.weight)
        num_capped = totals.capped


def _progress_at(fraction: Column, source: Column) -> Column:
    """Solve a quadratic for the progress at which a source reaches ``fraction`` of its target."""
    num_segments = F.size(source.areas) - 1
    target_area = fraction * F.get(source.areas, num_segments)
    segment = (
        F.size(
            F.filter(
                F.slice(source.areas, 1, num_segments), lambda area: area < target_area
            )
        )
        - 1
    )
    remaining = target_area - F.get(source.areas, segment)
    start_weight = F.get(source.weights, segment)
    slope = F.get(source.weights, segment + 1) - start_weight
    weight_at_target = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining, F.lit(0.0))
    )
    return (
        segment
        + F.least(
            F.try_divide(2 * remaining, start_weight + weight_at_target), F.lit(1.0)
        )
    ) / num_segments
