"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Each document has an expected number of copies. The integer part is guaranteed, and the fractional part is the inclusion
probability of one extra copy. Documents are ranked by random odds divided by their inclusion odds, and each source
takes the lowest ranks until it reaches its target. Sample sizes are set in words, since a mix is measured in words.
Duplicate rows pool their expected copies, so at most one copy is random regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.columns import (
    WORD_PATTERN,
    left_join_columns,
    document_key,
    unique_column_name,
)
from tunemill.operators.ordering import number_rows
from tunemill.operators.skew import salted_join
from tunemill.scratch import Workspace, materialize

_ROWS_PER_RANGE = 2**16


def length_merit(size: Column) -> Column:
    """Score a document by log2 of its length, so that full texts are upsampled more than short fragments."""
    return F.log2(size + 1)


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a source mix.

    ``weights`` maps sources to weights (unlisted sources get 0), or lists weights that are assigned cyclically to the
    sources in code point order, nulls last. A budget of ``total_share`` times the corpus word count is split by weight.
    Each source is capped at ``max_copies`` times its own word count; the excess is redistributed to the rest by weight.
    Within a source, copies are proportional to ``merit``: a score computed from the word count and any input column,
    rounded up to an integer of at least 1.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    merit: Callable[[Column], Column] = length_merit
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                "A mix needs weights and a total share of at least 0, and at least one copy."
            )


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the sampling plan for a mix, with one row per input row.

    The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled),
    ``source``, ``copies`` and ``expected_copies``. Each source is within half a document of its target, and results are
    deterministic. A null source is treated as a separate source. A text that is null or has no words gets size 0 and no
    copies. Null ids are treated like any other id. Rows with the same id, text and source use their highest merit and
    split their copies as evenly as possible. Very long texts are counted and sampled without truncation. Empty input
    gives no rows, and other input columns are ignored.
    """
    plan, max_duplicates = _plan_distinct_docs(docs, recipe)
    ranges = plan.withColumn(
        "first", F.expr(f"explode(sequence(0L, n_rows - 1, {_ROWS_PER_RANGE}))")
    )
    if max_duplicates > _ROWS_PER_RANGE:
        ranges = ranges.repartition("doc", "first")
    row_indices = F.expr(
        f"explode(sequence(first, least(first + {_ROWS_PER_RANGE}, n_rows) - 1))"
    )
    copies = _copies_for_row(F.col("copies"), F.col("n_rows"), F.col("turn"))
    return (
        ranges.withColumn("turn", row_indices)
        .withColumn("copies", copies)
        .selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "stratum.source",
            "copies",
            "expected_copies",
        )
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Resample ``docs`` as planned by :func:`plan_mix`, emitting each row once per copy with all columns unchanged."""
    allocation_col, (plan, max_duplicates) = unique_column_name(
        docs, "due"
    ), _plan_distinct_docs(docs, recipe)
    joined = left_join_columns(
        docs,
        document_key("source"),
        plan.select("doc", F.struct("copies", "n_rows").alias(allocation_col)),
    )
    allocation = F.col(allocation_col)
    with_copies = joined.filter(allocation["n_rows"] == 1).withColumn(
        allocation_col, allocation["copies"].cast("int")
    )
    if max_duplicates > 1:
        with_copies = with_copies.union(
            _distribute_copies_across_duplicates(
                joined.filter(allocation["n_rows"] > 1), allocation_col
            )
        )
    return with_copies.withColumn(
        allocation_col, F.explode(F.array_repeat(F.lit(0), allocation))
    ).drop(allocation_col)


def _copies_for_row(copies: Column, n_rows: Column, row_index: Column) -> Column:
    """Return one row's share of ``copies``. The shares of any ``n_rows`` consecutive indices sum to ``copies``."""
    return F.call_function("div", copies + row_index % n_rows, n_rows).cast("int")


def _distribute_copies_across_duplicates(
    duplicates: DataFrame, allocation_col: str
) -> DataFrame:
    """Replace ``allocation_col``, which holds the total ``copies`` of ``n_rows`` duplicates, with each row's share.

    Duplicates are ordered by a hash of their other columns. Ties between identical rows are broken by their position in
    a materialised table, which spreads them across the sort's tasks and is stable across task retries.
    """
    with Workspace(duplicates.sparkSession) as workspace:
        keyed_rows = workspace.table(
            duplicates.select(
                document_key("source").alias("doc"), F.struct("*").alias("row")
            )
        )
        with_sort_keys = keyed_rows.withColumns(
            {
                "others": F.xxhash64(F.to_json("row")),
                "place": F.monotonically_increasing_id(),
            }
        )
        numbered = number_rows(with_sort_keys, ["doc", "others", "place"]).rows
    allocation = F.col("row")[allocation_col]
    updated_row = F.col("row").withField(
        allocation_col,
        _copies_for_row(allocation["copies"], allocation["n_rows"], F.col("ix")),
    )
    return numbered.select(updated_row.alias("row")).select("row.*")


def _plan_distinct_docs(docs: DataFrame, recipe: MixRecipe) -> tuple[DataFrame, int]:
    """Return each distinct ``doc`` with the total ``copies`` for its ``n_rows`` rows, and the maximum ``n_rows``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    scored_docs = docs.select(
        document_key("source").alias("doc"),
        F.struct("source").alias("stratum"),
        size.alias("size"),
        F.greatest(F.ceil(recipe.merit(size)), F.lit(1)).cast("double").alias("merit"),
    )
    deduplicated = scored_docs.groupBy("doc", "stratum", "size").agg(
        F.max("merit").alias("merit"), F.count("*").alias("n_rows")
    )
    with Workspace(docs.sparkSession) as workspace:
        distinct_docs, metrics = workspace.measured(
            deduplicated, most_repeats=F.max("n_rows")
        )
        total_words = F.sum(F.col("size") * F.col("n_rows")).alias("size")
        merit_stats = distinct_docs.groupBy("stratum", "merit").agg(
            total_words, F.count("*").alias("n_docs")
        )
        sources = workspace.table(
            _with_sampling_rates(
                _compute_source_targets(merit_stats, recipe),
                merit_stats,
                recipe.max_copies,
            )
        )
        ranked = materialize(
            _with_pareto_ranks(salted_join(distinct_docs, sources, "stratum"), recipe)
        )
    return _allocate_copies(ranked), metrics["most_repeats"] or 0


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("stratum.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[
        (F.col("ix") % len(weights)).cast("int")
    ]


def _compute_source_targets(merit_stats: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise words per unit weight until no more sources are capped."""
    totals = merit_stats.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.sum("n_docs").alias("n_docs")
    )
    sources = number_rows(totals, [F.col("stratum.source").asc_nulls_last()]).rows
    weight = _source_weight(recipe.weights)
    max_words = F.col("source_size") * float(recipe.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (max_words <= weight * words_per_weight) & (weight > 0)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(recipe.total_share)
            - F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            ).drop("ix")
        words_per_weight = remaining_budget / uncapped_weight


def _with_sampling_rates(
    sources: DataFrame, merit_stats: DataFrame, max_copies: int
) -> DataFrame:
    """Add the sampling ``rate``, in copies per unit of merit, at which each source meets its target.

    Assuming that all merit scores above a cutoff are capped at ``max_copies`` gives a lower bound on the rate, which is
    exact for the correct cutoff. The true rate is therefore the maximum over all cutoffs.
    """
    merit_window = Window.partitionBy("stratum").orderBy("merit")
    words_above = F.col("source_size") - F.sum("size").over(merit_window)
    rate = F.try_divide(
        F.col("target") - max_copies * words_above,
        F.sum(F.col("merit") * F.col("size")).over(merit_window),
    )
    rates = (
        merit_stats.drop("n_docs")
        .join(sources, "stratum")
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
    )
    return rates.groupBy(*sources.columns).agg(F.max("rate").alias("rate"))


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _with_pareto_ranks(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add ``due`` (expected copies summed over duplicates), the log Pareto ``rank``, and that rank's ``band``."""
    expected_copies = F.least(
        F.col("rate") * F.col("merit"), F.lit(float(recipe.max_copies))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(recipe.seed), "doc"), 12) + 0.5
    ) / 2.0**52
    inclusion_prob = F.greatest(F.col("due") % 1, F.lit(1e-300))
    return (
        docs.withColumn(
            "expected_copies", F.when(F.col("size") > 0, expected_copies).otherwise(0.0)
        )
        .withColumn("due", F.col("expected_copies") * F.col("n_rows"))
        .withColumn("rank", _logit(uniform) - _logit(inclusion_prob))
        .withColumn("band", F.floor(F.col("rank") * F.sqrt("n_docs") / 4))
        .drop("rate", "merit", "n_docs")
    )


def _allocate_copies(ranked: DataFrame) -> DataFrame:
    """Add ``copies``: the guaranteed copies, plus one for the lowest ranks while that moves the total closer to target.

    The running total is computed across a source's bands and then within each band, so no window partition holds much
    more than the square root of the source's row count.
    """
    guaranteed_copies = F.floor("due")
    optional_words = F.when(F.col("due") > guaranteed_copies, F.col("size")).otherwise(
        0
    )
    band_totals = ranked.groupBy("stratum", "band").agg(
        F.sum(guaranteed_copies * F.col("size")).alias("certain"),
        F.sum(optional_words).alias("optional"),
    )
    source_window = Window.partitionBy("stratum")
    band_offset = (
        F.sum("certain").over(source_window)
        + F.sum("optional").over(source_window.orderBy("band"))
        - F.col("optional")
    )
    with_offsets = ranked.join(
        band_totals.select("stratum", "band", band_offset.alias("before_band")),
        ["stratum", "band"],
    )

    band_window = Window.partitionBy("stratum", "band").orderBy("rank")
    running_total = F.col("before_band") + F.sum(optional_words).over(band_window)
    words_at_rank = F.sum(optional_words).over(
        band_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_sampled = (optional_words > 0) & (
        running_total - words_at_rank / 2 <= F.col("target")
    )
    return with_offsets.withColumn(
        "copies", (guaranteed_copies + is_sampled.cast("int")).cast("int")
    )
