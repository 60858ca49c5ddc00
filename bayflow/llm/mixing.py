"""Mix sources to target weights by allocating a token budget over a hierarchy, such as domain, language and source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to its siblings first,
and to its parent's siblings only once they are all at capacity. Each leaf then samples its documents epoch by epoch,
with a new seeded order per epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayflow.llm.rows import document_key
from bayflow.operators.relational import broadcast_if_small
from bayflow.workspace import checkpoint_dataframe

# Split each leaf's sort keys into 128 ranges, then split the cutoff range again. Only the final range is sorted.
_RANGE_BITS = 7


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy: the ``value`` to group documents by, and each group's relative weight.

    Each key in ``weights`` is either a value, or a path of values from the root that limits the weight to that branch.
    Unlisted values, including null, use ``default``. A weight of zero excludes the branch.
    """

    value: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        result = F.lit(float(self.default))
        for key in sorted(self.weights, key=lambda key: isinstance(key, tuple)):
            matches_key = (
                path == F.lit(list(key))
                if isinstance(key, tuple)
                else F.element_at(path, -1) == key
            )
            result = F.when(matches_key, float(self.weights[key])).otherwise(result)
        return result


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``leaf``, ``epoch``, ``n_tokens`` and ``n_used``.

    ``tokens`` is the per-document token count. ``budget`` is the target token total and defaults to the corpus total.
    It is met exactly unless ``max_epochs`` passes over the data yield too few tokens. Texts are never truncated:
    ``n_used`` is less than ``n_tokens`` only for the document at a leaf's budget cutoff. Sampling depends only on the
    seed, ids and texts, not on partitioning.

    Input columns are preserved unless replaced by one of the four added columns. Null is a separate group at every
    level. Documents without tokens are never sampled. Rows with the same id and text tie and are sampled together;
    at the cutoff, they split the remaining budget evenly, rounded up. Empty input returns no rows.
    """
    leaf = F.array(*[F.coalesce(level.value).cast("string") for level in levels])
    annotated_docs = docs.select(
        F.struct("*").alias("whole"),
        leaf.alias("leaf"),
        F.xxhash64(document_key()).alias("identity"),
        tokens.cast("long").alias("n_tokens"),
    )
    doc_sizes = checkpoint_dataframe(annotated_docs.drop("whole")).filter(
        F.col("n_tokens") > 0
    )
    leaf_totals = checkpoint_dataframe(
        doc_sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
    )
    budgets = allocate_token_budget(leaf_totals, levels, budget, max_epochs).join(
        leaf_totals, "leaf"
    )
    plan = checkpoint_dataframe(
        budgets.selectExpr(
            "leaf", "budget div supply AS full_epochs", "budget % supply AS rest"
        )
    )

    sort_key = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    partial_epoch = (
        doc_sizes.join(broadcast_if_small(plan), "leaf")
        .filter(F.col("rest") > 0)
        .withColumn("order", sort_key)
    )
    cutoffs = checkpoint_dataframe(
        plan.select("leaf", "full_epochs").join(
            _find_cutoff_documents(partial_epoch), "leaf", "left"
        )
    )

    n_epochs = F.col("full_epochs") + F.coalesce(
        sort_key <= F.col("last_order"), F.lit(False)
    ).cast("int")
    is_cutoff = (F.col("epoch") == F.col("full_epochs")) & (
        sort_key == F.col("last_order")
    )
    new_columns = {
        "leaf": F.col("leaf"),
        "epoch": F.col("epoch").cast("int"),
        "n_tokens": F.col("n_tokens"),
        "n_used": F.when(is_cutoff, F.col("last_tokens")).otherwise(F.col("n_tokens")),
    }
    epochs = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    return (
        annotated_docs.join(broadcast_if_small(cutoffs), "leaf")
        .withColumn("epoch", F.explode(epochs))
        .select(
            *[
                F.col("whole")[name].alias(name)
                for name in docs.columns
                if name.lower() not in new_columns
            ],
            *[column.alias(name) for name, column in new_columns.items()],
        )
    )


def allocate_token_budget(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None,
    max_epochs: int,
) -> DataFrame:
    """Allocate an integer token ``budget`` to each ``leaf``, given its available tokens per epoch (``supply``)."""
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mixture needs a level, at least one epoch and a budget that isn't negative"
        )
    leaves = leaf_totals.withColumn("capacity", F.col("supply") * max_epochs)
    for depth, level in enumerate(levels, 1):
        leaves = leaves.filter(level.weight(F.slice("leaf", 1, depth)) > 0)
    if budget is None:
        budget = leaf_totals.agg(F.sum("supply")).first()[0] or 0

    parents = None
    for depth, level in enumerate(levels, 1):
        nodes = leaves.groupBy(F.slice("leaf", 1, depth).alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": level.weight(F.col("path")),
            }
        )
        nodes = (
            nodes.withColumn("budget", F.lit(budget))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = _split_parent_budget(nodes).withColumnRenamed("path", "parent")
    return parents.withColumnRenamed("parent", "leaf")


def _split_parent_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by water-filling: each child gets ``min(level * weight, capacity)``.

    Children are ordered by capacity-to-weight ratio. For each child, assuming all preceding children are saturated
    gives a lower bound on the water level, and the true level is the largest of these bounds. Tokens left over after
    rounding down are assigned by the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    by_ratio_asc = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    by_ratio_desc = siblings.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    capacity_before = F.sum("capacity").over(by_ratio_asc) - F.col("capacity")
    base_share = F.floor("share")
    has_capacity = F.floor("share") < F.col("capacity")
    by_remainder = siblings.orderBy(
        F.desc(has_capacity), base_share - F.col("share"), "path"
    )
    gets_extra_token = has_capacity & (
        F.row_number().over(by_remainder)
        <= F.col("budget") - F.sum(base_share).over(siblings)
    )
    return (
        nodes.withColumn(
            "level",
            (F.col("budget") - capacity_before) / F.sum("weight").over(by_ratio_desc),
        )
        .withColumn(
            "share",
            F.least("capacity", F.max("level").over(siblings) * F.col("weight")),
        )
        .select("path", (base_share + gets_extra_token.cast("long")).alias("budget"))
    )


def _find_cutoff_documents(epoch: DataFrame) -> DataFrame:
    """Return each leaf's cutoff sort key (``last_order``) and the tokens left per row at that key (``last_tokens``)."""
    for bits in (_RANGE_BITS, 2 * _RANGE_BITS):
        binned = epoch.withColumn("range", F.shiftright("order", 64 - bits))
        cutoff_ranges = checkpoint_dataframe(
            _find_budget_cutoff(binned, "range").drop("n_rows")
        )
        epoch = binned.drop("rest").join(
            broadcast_if_small(cutoff_ranges), ["leaf", "range"]
        )
    cutoffs = _find_budget_cutoff(epoch, "order")
    return cutoffs.selectExpr(
        "leaf", "order AS last_order", "(rest + n_rows - 1) div n_rows AS last_tokens"
    )


def _find_budget_cutoff(df: DataFrame, step: str) -> DataFrame:
    """Return the ``step`` value that exhausts each leaf's budget (``rest``), and the budget left before that step."""
    step_totals = df.groupBy("leaf", "rest", step).agg(
        F.sum("n_tokens").alias("size"), F.count("*").alias("n_rows")
    )
    tokens_before = F.sum("size").over(
        Window.partitionBy("leaf").orderBy(step)
    ) - F.col("size")
    return (
        step_totals.withColumn("rest", F.col("rest") - tokens_before)
        .filter(F.col("rest").between(1, F.col("size")))
        .drop("size")
    )
