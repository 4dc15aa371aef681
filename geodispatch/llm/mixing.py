"""Mix possibly overlapping sources to target weights while minimising repetition."""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.documents import (
    HAS_WORD,
    WORD_COUNT,
    deduplicate_by_doc_id,
    read_corpus,
)
from geodispatch.llm.prefix_sums import with_prefix_sums
from geodispatch.workspace import materialize

Source = str | None
SourceSet = tuple[Source, ...]

# The flow solver uses one row per distinct source set. Exceeding this limit raises rather than silently truncating.
MAX_SOURCE_SETS = 100_000

DEFAULT_WEIGHTS = (5, 2, 1)
DEFAULT_SCALE = 1.5
MAX_EPOCHS = 2
SEED = 0

_SINGLE_SOURCE_EXPR = "array(string(source)) AS sources"
_SOURCE_RANGES_TYPE = pa.list_(pa.struct({"source": pa.string(), "until": pa.int64()}))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    return compute_default_mix(read_corpus(spark, data_dir))


def resample_documents(documents: DataFrame) -> DataFrame:
    """Resample the corpus to the default mix, emitting each document's row unchanged once per copy.

    No text is shuffled. Each epoch takes a source's documents up to a cutoff in their seeded order, so a row's copy
    count follows from the broadcast cutoffs, of which there are at most ``MAX_SOURCE_SETS`` per epoch.
    """
    documents = deduplicate_by_doc_id(documents)
    sort_key = f"struct({_sampling_hash(SEED)} AS draw, doc_id)"
    cutoff_exprs = ", ".join(
        f"max(if(copies > {epoch}, {sort_key}, NULL))" for epoch in range(MAX_EPOCHS)
    )
    cutoffs = materialize(
        _mix_by_source(documents)
        .groupBy("sources")
        .agg(F.expr(f"array({cutoff_exprs}) AS lasts"))
    )
    candidates = documents.where(HAS_WORD).selectExpr(
        "struct(*) AS document", f"{sort_key} AS place", _SINGLE_SOURCE_EXPR
    )
    explode_copies = "explode(filter(lasts, last_taken -> place <= last_taken))"
    return (
        candidates.join(F.broadcast(cutoffs), "sources")
        .selectExpr("document", explode_copies)
        .select("document.*")
    )


def compute_default_mix(documents: DataFrame) -> DataFrame:
    """Mix by ``source`` to 150% of the total word count, using at most two epochs.

    Weights cycle through 5, 2, 1 in source name order. A null source is treated as its own source and sorts last.
    Null and duplicate ids are removed first by :func:`deduplicate_by_doc_id`.

    Returns ``doc_id, size, source_size, target, taken, copies``.
    """
    return _mix_by_source(deduplicate_by_doc_id(documents)).drop("sources")


def _mix_by_source(documents: DataFrame) -> DataFrame:
    members = materialize(
        documents.selectExpr("doc_id", f"{WORD_COUNT} AS size", _SINGLE_SOURCE_EXPR)
    )
    sizes = {
        source: size for (source,), size in collect_source_set_sizes(members).items()
    }
    weights = dict(zip(sizes, cycle(DEFAULT_WEIGHTS)))
    targets = compute_capped_targets(
        weights, sizes, DEFAULT_SCALE * sum(sizes.values()), MAX_EPOCHS
    )
    source_stats = _create_source_set_df(
        documents.sparkSession,
        [(source,) for source in sizes],
        source_size=pa.array(sizes.values(), pa.int64()),
        target=pa.array([targets[source] for source in sizes], pa.float64()),
    )
    mix = mix_sources(members, targets).join(F.broadcast(source_stats), "sources")
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "sources"
    )


def mix_sources(
    members: DataFrame,
    targets: Mapping[Source, float],
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Sample whole documents so that each source approximates its target, measured in the same unit as ``size``.

    ``members`` has ``doc_id``, ``size`` and ``sources``, the array of all sources that the document belongs to.
    It is scanned several times. Each row is returned with ``copies``, ``taken`` (size times copies) and ``credited``,
    the source each copy is attributed to. Rows with a null or zero size, or null or empty sources, get no copies.

    :func:`solve_min_cost_flow` determines how much each source set contributes to each source. A set's documents are
    concatenated in a seeded order, repeated for each epoch, and divided into consecutive ranges, one per source.
    Each copy is assigned to the range containing its midpoint, so allocations are accurate to within one document
    and results are deterministic.
    """
    members = _normalise_members(members)
    ranges = defaultdict(list)
    for (source_set, source), amount in solve_min_cost_flow(
        collect_source_set_sizes(members), targets, max_epochs
    ).items():
        ranges[source_set].append(
            (source, amount + (ranges[source_set][-1][1] if ranges[source_set] else 0))
        )
    ranges_df = _create_source_set_df(
        members.sparkSession,
        list(ranges),
        stretches=pa.array(ranges.values(), _SOURCE_RANGES_TYPE),
    )
    hashed = members.withColumn("draw", F.expr(_sampling_hash(seed)))
    with_offsets = with_prefix_sums(
        hashed, "size", ["draw", "doc_id", "size"], keys=["sources"]
    )
    matching_range = "get(filter(stretches, s -> 2 * (epoch * total + before) + size < 2 * s.until AND size > 0), 0)"
    credited_sources = f"array_compact(transform(sequence(0, {max_epochs - 1}), epoch -> {matching_range})).source"
    assigned = with_offsets.join(F.broadcast(ranges_df), "sources", "left").withColumn(
        "credited", F.expr(credited_sources)
    )
    return assigned.selectExpr(
        *members.columns,
        "size(credited) AS copies",
        "size * size(credited) AS taken",
        "credited",
    )


def collect_source_set_sizes(members: DataFrame) -> dict[SourceSet, int]:
    """Collect the total document size per source set, ordered by the sources' code points with nulls last."""
    rows = (
        _normalise_members(members)
        .groupBy("sources")
        .sum("size")
        .limit(MAX_SOURCE_SETS + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCE_SETS:
        raise ValueError(
            f"The documents fall into more than {MAX_SOURCE_SETS} combinations of sources."
        )
    rows.sort(
        key=lambda row: [(source is None, source or "") for source in row.sources]
    )
    return {tuple(sources): size for sources, size in rows}


def compute_capped_targets(
    weights: Mapping[Source, float],
    sizes: Mapping[Source, int],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``budget`` by weight, capping each source at ``max_epochs`` times its size and reallocating the excess."""
    targets = dict.fromkeys(weights, 0.0)
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: sizes.get(source, 0) / positive_weights[source],
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_epochs * sizes.get(source, 0),
        )
        targets[source], remaining_budget, remaining_weight = (
            float(target),
            remaining_budget - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int],
    targets: Mapping[Source, float],
    max_epochs: int,
    steps_per_epoch: int = 16,
) -> dict[tuple[SourceSet, Source], int]:
    """Solve a min-cost max-flow from source sets to source targets, returning the flow for each pair.

    Each set's capacity is divided into equal steps of increasing per-token cost. This gives a convex repetition cost
    that approximates the square of the epochs used. All other edges have zero cost, so the shortest augmenting path
    always starts with the cheapest step that can still reach unmet demand, and steps are tried in that order.
    """
    demand = Counter({source: round(target) for source, target in targets.items()})
    flow: dict[Source, Counter[SourceSet]] = defaultdict(Counter)
    saturated: set[Source] = set()
    for step in range(max_epochs * steps_per_epoch):
        for source_set, size in sizes.items():
            supply = (
                size * (step + 1) // steps_per_epoch - size * step // steps_per_epoch
            )
            while supply and (
                path := _find_augmenting_path(source_set, flow, demand, saturated)
            ):
                reverse_edges = [
                    (supplier, source)
                    for (supplier, _), (_, source) in zip(path[1:], path)
                ]
                reverse_capacity = min(
                    (flow[source][supplier] for supplier, source in reverse_edges),
                    default=math.inf,
                )
                amount = min(supply, demand[path[-1][1]], reverse_capacity)
                for edges, delta in ((path, amount), (reverse_edges, -amount)):
                    for supplier, source in edges:
                        flow[source][supplier] += delta
                supply -= amount
                demand[path[-1][1]] -= amount
    return {
        (supplier, source): amount
        for source in flow
        for supplier, amount in flow[source].items()
        if amount
    }


def _find_augmenting_path(
    source_set: SourceSet,
    flow: Mapping[Source, Counter[SourceSet]],
    demand: Counter[Source],
    saturated: set[Source],
) -> list[tuple[SourceSet, Source]] | None:
    """Find a path from ``source_set`` to a source with unmet demand by breadth-first search.

    Each edge after the first reroutes flow away from the previous edge's source. Sources visited by a failed search
    can never reach unmet demand again, so they are added to ``saturated``.
    """
    queue = deque(
        [(source_set, source)] for source in source_set if source not in saturated
    )
    visited = set(source_set)
    while queue:
        path = queue.popleft()
        current_source = path[-1][1]
        if demand[current_source] > 0:
            return path
        for supplier in (
            supplier for supplier, amount in flow[current_source].items() if amount
        ):
            queue.extend(
                [*path, (supplier, source)]
                for source in supplier
                if source not in visited and source not in saturated
            )
            visited.update(supplier)
    saturated.update(visited)
    return None


def _create_source_set_df(
    spark: SparkSession, source_sets: list[SourceSet], **columns: pa.Array
) -> DataFrame:
    """A row per pattern. Given as Python rows instead of Arrow, it would start more Python workers on each executor."""
    return spark.createDataFrame(
        pa.table({"sources": pa.array(source_sets, pa.list_(pa.string())), **columns})
    )


def _sampling_hash(seed: int) -> str:
    return f"xxhash64(doc_id, {seed})"


def _normalise_members(members: DataFrame) -> DataFrame:
    source_set = "array_sort(array_distinct(coalesce(sources, array())))"
    return members.selectExpr(
        "doc_id", "greatest(bigint(size), 0) AS size", f"{source_set} AS sources"
    )
