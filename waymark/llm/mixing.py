"""Mix sources to target weights with hierarchical token budgets, using only DataFrame operations.

Each level of the tree is a column, such as domain, language or source. A node's capacity is its
token count times ``max_epochs``, and its budget is split among its children by weight. Budget that
exceeds a child's capacity is redistributed to its siblings. If they are also at capacity, the
shortfall is redistributed to the parent's siblings.

Each leaf orders its documents by epoch, with a separate seeded order per epoch, and samples the
prefix that fills its budget. A single leaf may hold much of the corpus, so leaves are never fully
sorted: the cutoff is found by summing tokens over successively narrower hash ranges, as in radix
selection. Documents are then filtered map-side against their leaf's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    stored_step,
)
from waymark.llm.columns import pack_row, text_or_empty, unpack_row, word_count

# Each pass splits a leaf's remaining hash range into 2 ** RANGE_BITS buckets, which bounds the sort size.
RANGE_BITS = 7


@dataclass(frozen=True)
class MixLevel:
    """A level of the tree: the column that identifies its nodes, and their relative sibling weights.

    ``weights`` is keyed by node name or by full path from the root; a path takes precedence.
    Unlisted nodes, including null, use ``default``. Nodes with zero weight are excluded.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )


@dataclass(frozen=True)
class MixRecipe:
    """The tree levels and token budget: ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if min(self.total_tokens or 0, self.corpus_share) < 0:
            raise ValueError("a budget cannot be negative")


def mix_sources(
    documents: DataFrame, recipe: MixRecipe, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``n_tokens`` and a zero-based ``epoch``.

    ``tokens`` is a row's token count and defaults to its word count; null and negative values count
    as zero. Documents are never truncated: one is sampled if it starts within its leaf's budget, so
    a leaf overshoots by less than one document. Empty texts use no budget and follow the normal
    sampling order, but a leaf with no tokens produces no rows. Null is treated as a regular node.
    Rows in a leaf that share an id, including null, are sampled together. If the budget exceeds the
    total capacity, everything available is returned.
    """
    rows = _pack_with_leaf_path(documents, recipe, tokens)
    cutoffs = _compute_epoch_cutoffs(rows.drop("row"), recipe)
    rows = rows.join(broadcast_if_small(cutoffs, cutoffs.count()), "path")
    in_partial_epoch = F.coalesce(
        _sampling_order_key(recipe) <= F.col("last_turn"), F.lit(False)
    )
    sampled = rows.withColumn(
        "draws", F.col("epochs") + in_partial_epoch.cast("int")
    ).filter("draws > 0")
    sampled = sampled.select(
        "row", "tokens", F.expr("explode(sequence(0, int(draws) - 1)) epoch")
    )
    return unpack_row(sampled, n_tokens=F.col("tokens"), epoch=F.col("epoch"))


def plan_budgets(rows: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute ``documents``, ``supply`` and ``budget`` for each eligible leaf from (path, tokens) rows."""
    leaves = rows.groupBy("path").agg(
        F.expr("count(*) documents"), F.expr("sum(tokens) supply")
    )
    leaves = materialize(leaves)
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )

    depths = range(1, len(recipe.levels) + 1)
    leaves = leaves.filter(
        F.least(F.col("supply"), *(_node_weight(recipe, n) for n in depths)) > 0
    )
    budgets = None
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        nodes = nodes.agg(
            (F.sum("supply") * recipe.max_epochs).alias("capacity")
        ).withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(recipe, depth),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("available", F.lit(total_budget))
        else:
            nodes = nodes.join(budgets.toDF("parent", "available"), "parent")
        budgets = _allocate_sibling_budgets(nodes)
    return leaves.join(budgets, "path")


def _pack_with_leaf_path(
    documents: DataFrame, recipe: MixRecipe, tokens: Column | None
) -> DataFrame:
    tokens = word_count(text_or_empty()) if tokens is None else tokens.cast("long")
    path = F.array(*(F.col(level.column).cast("string") for level in recipe.levels))
    return pack_row(
        documents,
        path=path,
        doc_id=F.col("doc_id"),
        tokens=F.greatest(tokens, F.lit(0)),
    )


def _node_weight(recipe: MixRecipe, depth: int) -> Column:
    """Return the weight of the node at the given depth of ``path``."""
    level = recipe.levels[depth - 1]
    path = F.slice("path", 1, depth)

    def lookup_weight(key: Column, key_type: type) -> list[Column]:
        entries = [
            F.lit(list(value) if isinstance(value, tuple) else value)
            for name, weight in level.weights.items()
            if isinstance(name, key_type)
            for value in (name, float(weight))
        ]
        return [F.try_element_at(F.create_map(*entries), key)] if entries else []

    configured_weights = lookup_weight(path, tuple) + lookup_weight(
        path[depth - 1], str
    )
    return F.coalesce(*configured_weights, F.lit(float(level.default)))


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each node gets ``min(capacity, level * weight)``.

    Siblings saturate in order of capacity / weight. Assuming that a node's preceding siblings are
    saturated gives a lower bound on the water level, and the level is the maximum of these bounds.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_budget = F.col("available") - (
        F.sum("capacity").over(running_window) - F.col("capacity")
    )
    nodes = nodes.withColumn(
        "bound", remaining_budget / F.sum("weight").over(reverse_window)
    )
    exact_budget = F.least(
        "capacity", F.max("bound").over(full_window) * F.col("weight")
    )
    nodes = nodes.withColumn("exact", exact_budget).withColumn(
        "fraction", F.expr("exact % 1")
    )
    # Cumulative rounding makes the siblings' integer budgets sum to their parent's budget.
    running_sum = F.sum("fraction").over(running_window)
    previous_sum = F.sum("fraction").over(
        sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = F.round(running_sum) - F.round(F.coalesce(previous_sum, F.lit(0.0)))
    return nodes.select(
        "path", (F.floor("exact") + adjustment.cast("long")).alias("budget")
    )


def _sampling_order_key(recipe: MixRecipe) -> Column:
    """Return a document's sort key within its leaf's final, partial epoch."""
    return F.xxhash64(F.lit(recipe.seed), F.col("epochs"), F.col("doc_id"))


@stored_step
def _compute_epoch_cutoffs(rows: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each leaf's full ``epochs`` and the cutoff key (``last_turn``) of its partial epoch, if any."""
    rows = materialize(rows)
    plan, metrics = materialize_with_metrics(
        plan_budgets(rows, recipe).selectExpr(
            "*", "budget div supply epochs", "budget % supply wanted"
        ),
        leaves=F.count("*"),
        largest=F.max("documents"),
    )
    maybe_broadcast = partial(broadcast_if_small, rows=metrics["leaves"])
    keyed = rows.join(maybe_broadcast(plan), "path").withColumn(
        "turn", _sampling_order_key(recipe)
    )
    candidates = keyed
    for bits in range(RANGE_BITS, (metrics["largest"] or 0).bit_length(), RANGE_BITS):
        range_cols = {"range": F.shiftright("turn", 64 - bits)}
        cutoff_ranges = materialize(
            _find_cutoff_step(candidates.withColumns(range_cols), "range")
        )
        candidates = (
            keyed.drop("wanted")
            .withColumns(range_cols)
            .join(maybe_broadcast(cutoff_ranges), ["path", "range"])
        )
    cutoff_keys = _find_cutoff_step(candidates, "turn")
    return plan.join(cutoff_keys, "path", "left").selectExpr(
        "path", "epochs", "turn last_turn"
    )


def _find_cutoff_step(rows: DataFrame, step: str) -> DataFrame:
    """Find the ``step`` value containing each leaf's ``wanted``-th token, and the budget left for that step."""
    step_totals = rows.groupBy("path", "wanted", step).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step)
    ) - F.col("tokens")
    step_totals = step_totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return step_totals.filter("wanted BETWEEN 1 AND tokens").select(
        "path", step, "wanted"
    )
