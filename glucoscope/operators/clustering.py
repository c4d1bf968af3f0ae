"""K-means and exact DBSCAN on DataFrames of low-dimensional points.

K-means keeps the points on the executors: each Lloyd round is one pass that
assigns every point to its nearest centre and aggregates the new means per
cluster, and only the k centres (a size fixed by the caller) travel to the
driver. Several fits share their passes, so many values of k cost hardly more
rounds than one. MLlib's k-means|| supplies starting centres where the start is free.

DBSCAN (Ester et al., KDD 1996) is exact and distributed, following the grid
idea of Gan and Tao (SIGMOD 2015): points fall in grid cells of side
``eps / sqrt(d)``, so two points of one cell are always neighbours. Only nearby
cells meet, and whole boxes of their points are counted or linked at once;
clusters are connected components of the cells holding core points, found by
iterative min-label propagation with pointer jumping, checkpointed each round.
Grids suit the low dimensions of the meal features (two).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from glucoscope.operators import nearby
from glucoscope.operators.sequence import global_index
from glucoscope.runtime import cut_lineage

MAX_COMPONENT_ROUNDS = 200
#: A few tiles hold most of the points; with many small tasks they spread over the cores, whatever their size in bytes.
TILE_TASKS_PER_CORE = 4
#: K-means centres that move less than this may have come to rest.
STILL = 1e-9


# --------------------------------------------------------------------- K-means


def _double(v: float) -> str:
    """A SQL double literal that parses back to exactly ``v``."""
    return f"{float(v)!r}D"


def _quote(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _nearest_sql(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """SQL for struct(d2, c) of the nearest centre; equal distances go to the lower cluster."""
    cands = []
    for j, ctr in enumerate(centres):
        d2 = " + ".join(f"pow({_quote(c)} - {_double(v)}, 2)" for c, v in zip(cols, ctr))
        cands.append(f"named_struct('d2', {d2}, 'c', {j})")
    return f"array_min(array({', '.join(cands)}))"


def _nearest(x: np.ndarray, centres: Sequence[Sequence[float]]) -> np.ndarray:
    """The nearest centre of each row; equal distances go to the lower cluster."""
    return sum((np.array(c)[:, None] - x[:, i]) ** 2 for i, c in enumerate(zip(*centres))).argmin(axis=0)


@dataclass
class Fit:
    """One K-means fit: ``centres`` made the last assignment, whose means are ``final`` and whose sizes ``sizes``.

    An empty cluster keeps its previous centre. ``sse`` is the squared distance of all points to their final centre.
    While a centre moves by more than rounding errors, some assignment has changed; once all are ``still``, the
    points tell whether any did.
    """

    final: list[tuple[float, ...]]
    centres: list[tuple[float, ...]] | None = None
    sizes: list[int] = field(default_factory=list)
    rounds: int = 0
    still: bool = False
    done: bool = False
    sse: float = 0.0


def _cluster_sums(points: DataFrame, cols: Sequence[str], fits: Mapping[int, Fit]) -> dict[tuple[int, int], Row]:
    """One pass over the points for all ``fits``: the size and the sums of the columns per fit and cluster.

    For fits that may have ended it also counts the points that left their last cluster (``changed``), and adds up
    the squared distances to that cluster's final centre (``off``).
    """
    centres = {f: (fit.centres if fit.still else None, fit.final) for f, fit in fits.items()}
    values = ["n", "changed", "off", *(f"s{i}" for i in range(len(cols)))]
    names = ["fit", "cluster", *values]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {f: np.zeros((len(values), len(final))) for f, (_, final) in centres.items()}
        for batch in batches:
            x = np.column_stack([column.to_numpy() for column in batch.columns])
            for f, (last, final) in centres.items():
                cluster = _nearest(x, final)
                weights = [None, None, None, *x.T]
                if last:
                    was = _nearest(x, last)
                    weights[1:3] = cluster != was, ((x - np.array(final)[was]) ** 2).sum(axis=1)
                for i, weight in enumerate(weights):
                    if i == 0 or weight is not None:
                        totals[f][i] += np.bincount(cluster, weight, len(final))
        for f, total in totals.items():
            clusters = np.arange(total.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(clusters), f)), pa.array(clusters), *map(pa.array, total)], names)

    sums = points.mapInArrow(add, "fit long, cluster long, " + ", ".join(f"{v} double" for v in values))
    rows = sums.groupBy("fit", "cluster").agg(*[F.sum(v).alias(v) for v in values]).filter("n > 0").collect()
    return {(r["fit"], r["cluster"]): r for r in rows}


def lloyd(
    points: DataFrame, cols: Sequence[str], starts: Sequence[Sequence[Sequence[float]]], max_rounds: int | None = None
) -> list[Fit]:
    """Lloyd rounds from each of ``starts`` until no assignment changes or, if given, ``max_rounds`` rounds ran.

    The fits run side by side: a round is one pass over the points for all fits
    that still change. ``points`` should be materialised by the caller
    (a checkpoint, so a lost cached block is rebuilt from it, not from the
    whole lineage); the rounds read an in-memory copy that is dropped at the end.
    """
    fits = [Fit([tuple(float(v) for v in c) for c in start]) for start in starts]
    cached = points.select(*cols).repartition(points.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        while running := {f: fit for f, fit in enumerate(fits) if not fit.done}:
            sums = _cluster_sums(cached, cols, running)
            for f, fit in running.items():
                mine = {c: r for (of, c), r in sums.items() if of == f}
                if fit.still and (fit.rounds == max_rounds or not any(r["changed"] for r in mine.values())):
                    fit.done, fit.sse = True, sum(r["off"] for r in mine.values())
                    continue
                means = {c: tuple(r[f"s{i}"] / r["n"] for i in range(len(cols))) for c, r in mine.items()}
                fit.centres, fit.final = fit.final, [means.get(j, old) for j, old in enumerate(fit.final)]
                fit.sizes = [int(mine[j]["n"]) if j in mine else 0 for j in range(len(fit.final))]
                fit.rounds += 1
                fit.still = fit.rounds == max_rounds or np.allclose(fit.centres, fit.final, rtol=0, atol=STILL)
        return fits
    finally:
        cached.unpersist()


def kmeans_assign(
    points: DataFrame, cols: Sequence[str], assign_centres, final_centres
) -> DataFrame:
    """``cluster`` by ``assign_centres`` and ``dist2`` to that cluster's final centre."""
    table = "array(" + ", ".join(
        "array(" + ", ".join(_double(v) for v in c) + ")" for c in final_centres
    ) + ")"
    cluster = f"({_nearest_sql(cols, assign_centres)}).c"
    dist2 = " + ".join(
        f"pow({_quote(c)} - element_at(element_at({table}, cluster + 1), {i + 1}), 2)" for i, c in enumerate(cols)
    )
    return points.withColumn("cluster", F.expr(cluster).cast("int")).withColumn("dist2", F.expr(dist2))


def lowest_id_centres(points: DataFrame, id_col: str, cols: Sequence[str], k: int) -> list[tuple[float, ...]]:
    """The points of the ``k`` lowest ids, in id order (a top-k: ``k`` rows reach the driver)."""
    rows = points.orderBy(id_col).select(*cols).limit(k).collect()
    return [tuple(float(r[c]) for c in cols) for r in rows]


def mllib_centres(points: DataFrame, cols: Sequence[str], k: int, seed: int = 0) -> list[tuple[float, ...]]:
    """Starting centres by MLlib's k-means||; k = 1 is the mean."""
    if k == 1:
        row = points.agg(*[F.avg(c).alias(c) for c in cols]).first()
        return [tuple(float(row[c]) for c in cols)]
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points.select(*cols))
    model = KMeans(k=k, seed=seed, maxIter=0, featuresCol="_features").fit(vec)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def kmeans_fit(points: DataFrame, cols: Sequence[str], init, max_rounds: int | None = None) -> tuple[DataFrame, int]:
    """Assignment DataFrame (with ``cluster``, ``dist2``) and the number of rounds run."""
    fit = lloyd(points, cols, [init], max_rounds)[0]
    return kmeans_assign(points, cols, fit.centres, fit.final), fit.rounds


# ---------------------------------------------------------------------- DBSCAN


def _cell(cols: Sequence[str], side: float, groups: Sequence[str]) -> Column:
    parts = [F.col(g).cast("long") for g in groups] + [F.floor(F.col(c) / F.lit(side)).cast("long") for c in cols]
    return F.array(*parts)


def _neighbour_offsets(d: int, include_self: bool) -> list[tuple[int, ...]]:
    """Cell offsets whose cells can hold a point within eps, for cells of side eps / sqrt(d)."""
    reach = math.ceil(math.sqrt(d))
    out = []
    for off in itertools.product(range(-reach, reach + 1), repeat=d):
        gap2 = sum(max(abs(o) - 1, 0) ** 2 for o in off)
        if gap2 <= d and (include_self or any(off)):
            out.append(off)
    return out


def _cell_pairs(
    left: DataFrame, right: DataFrame, cols: Sequence[str], eps: float, n_groups: int, include_same_cell: bool,
) -> DataFrame:
    """Pairs (a, b) within ``eps`` between two point sets that carry ``_pid``, ``_cell`` and ``cols``.

    Each left point is copied to the cells that can hold its neighbours and
    equi-joined on the cell key; adaptive execution splits a hot cell key
    over several tasks. Columns: a, b, a_cell, b_cell, dist2.
    """
    offsets = _neighbour_offsets(len(cols), include_same_cell)
    shifted = F.array(*[
        F.array(*[F.col("_cell")[i] for i in range(n_groups)],
                *[F.col("_cell")[n_groups + i] + F.lit(o) for i, o in enumerate(off)])
        for off in offsets
    ])
    a = left.select(
        F.col("_pid").alias("a"), F.col("_cell").alias("a_cell"),
        *[F.col(c).alias(f"_a_{c}") for c in cols], F.explode(shifted).alias("_key"),
    )
    b = right.select(
        F.col("_pid").alias("b"), F.col("_cell").alias("b_cell"),
        *[F.col(c).alias(f"_b_{c}") for c in cols], F.col("_cell").alias("_key"),
    )
    dist2 = sum((F.col(f"_a_{c}") - F.col(f"_b_{c}")) ** 2 for c in cols)
    return (
        a.join(b, "_key")
        .withColumn("dist2", dist2)
        .filter(F.col("dist2") <= F.lit(eps * eps))
        .select("a", "b", "a_cell", "b_cell", "dist2")
    )


def candidate_pairs(
    points: DataFrame, id_col: str, cols: Sequence[str], eps: float,
    groups: Sequence[str] = (), include_same_cell: bool = True,
) -> DataFrame:
    """Ordered pairs (a, b) within ``eps`` (inclusive), found through nearby grid cells.

    Columns: a, b, a_cell, b_cell, dist2. With ``include_same_cell`` false, pairs
    inside one cell (always neighbours) are skipped. Pairs never cross groups.
    """
    side = eps / math.sqrt(len(cols))
    base = points.select(F.col(id_col).alias("_pid"), *cols, _cell(cols, side, groups).alias("_cell"))
    return _cell_pairs(base, base, cols, eps, len(groups), include_same_cell)


def _by_tile(points: DataFrame, d: int, n_groups: int) -> GroupedData:
    """The points grouped by ``_tile``, a square of cells, each tile together with the cells around it that can hold neighbours.

    A tile is twice as wide as neighbours reach, so a point falls in two tiles along each axis. ``_own`` marks
    the points that lie in the tile itself.
    """
    reach = math.ceil(math.sqrt(d))

    def tile(shift: Sequence[int]) -> Column:
        axes = [F.floor((F.col("_cell")[n_groups + i] + F.lit(o)) / F.lit(2 * reach)) for i, o in enumerate(shift)]
        return F.array(*[F.col("_cell")[i] for i in range(n_groups)], *axes)

    tiles = F.array(*[tile(shift) for shift in itertools.product((-reach, reach), repeat=d)])
    placed = points.select("*", tile((0,) * d).alias("_home"), F.explode(tiles).alias("_tile"))
    tasks = TILE_TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    return placed.withColumn("_own", F.col("_home") == F.col("_tile")).drop("_home").repartition(tasks, "_tile").groupBy("_tile")


def _coordinates(table: pa.Table, cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in cols])


def neighbour_counts(points: DataFrame, cols: Sequence[str], eps: float, n_groups: int) -> DataFrame:
    """``(_cell, cols, _near_n)``: for each place with points, how many points lie within ``eps``.

    Points at the same place are counted together.
    """

    def count(table: pa.Table) -> pa.Table:
        own = table.filter(table.column("_own"))
        near = nearby.weight_within(_coordinates(own, cols), _coordinates(table, cols), table.column("_n").to_numpy(), eps)
        return own.select(["_cell", *cols]).append_column("_near_n", pa.array(near, pa.int64()))

    places = points.groupBy("_cell", *cols).agg(F.count(F.lit(1)).alias("_n"))
    fields = "_cell array<bigint>, " + ", ".join(f"{_quote(c)} double" for c in cols) + ", _near_n bigint"
    return _by_tile(places, len(cols), n_groups).applyInArrow(count, fields)


def linked_cells(points: DataFrame, cols: Sequence[str], eps: float, n_groups: int) -> DataFrame:
    """``(src, dst)``: cells that hold points within ``eps`` of each other, each pair once."""
    own = (0,) * len(cols)
    offsets = [off for off in _neighbour_offsets(len(cols), False) if off > own]

    def link(table: pa.Table) -> pa.Table:
        cells = table.column("_cell").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        order = np.lexsort(cells.T)
        cells, places, home = cells[order], _coordinates(table, cols)[order], table.column("_own").to_numpy()[order]
        starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(1)])
        boxes = {tuple(cells[at].tolist()): nearby.Box(x, np.ones(len(x))) for at, x in zip(starts, np.split(places, starts[1:]))}
        found = []
        for src in map(tuple, cells[starts[home[starts]]].tolist()):
            for off in offsets:
                dst = (*src[:n_groups], *(x + o for x, o in zip(src[n_groups:], off)))
                if dst in boxes and nearby.any_within(boxes[src], boxes[dst], eps):
                    found.append((src, dst))
        kind = pa.list_(pa.int64())
        return pa.table({"src": pa.array([src for src, _ in found], kind), "dst": pa.array([dst for _, dst in found], kind)})

    places = points.select("_cell", *cols).distinct()
    return _by_tile(places, len(cols), n_groups).applyInArrow(link, "src array<bigint>, dst array<bigint>")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """``(node, label)``: each node labelled with the smallest node of its component.

    ``edges`` holds (src, dst) pairs, read as undirected. Each round takes the
    minimum label over the neighbours, then jumps each label to its own label,
    and is written out with a flag for labels that moved; the loop stops when
    no label moved, which a scan of that one column tells.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        nbr = (
            both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("_l")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("_l").alias("_m"))
        )
        step = labels.join(nbr, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        jump = step.alias("x").join(step.alias("y"), F.col("x.label") == F.col("y.node"), "left").select(
            F.col("x.node").alias("node"),
            F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"),
            F.col("x._old").alias("_old"),
        )
        new = cut_lineage(jump.select("node", "label", (F.col("label") != F.col("_old")).alias("_moved")))
        labels = new.select("node", "label")
        if new.filter("_moved").limit(1).count() == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def dbscan(
    points: DataFrame, id_col: str, cols: Sequence[str], eps: float, min_samples: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Exact DBSCAN labels: ``id_col``, groups, cluster, kind, neighbours.

    Neighbours lie within ``eps`` inclusive and a point counts itself; a core
    point has at least ``min_samples`` neighbours. Clusters are numbered from 0
    in order of their smallest core id; a border point joins the
    lowest-numbered cluster among its core neighbours; the rest is noise (-1).
    With ``groups``, each group is clustered on its own.

    Neighbour pairs are never stored. All points of a cell are neighbours,
    whatever rounding says. Tiles of cells meet the points around them, and whole
    boxes of them are counted or linked at once; only boxes on the edge of the
    radius are compared point by point. Border points, which have few
    neighbours, find their cores by the cell-keyed join.
    """
    d = len(cols)
    side = eps / math.sqrt(d)
    ng = len(groups)
    pts = cut_lineage(
        points.select(F.col(id_col).alias("_pid"), *groups, *cols).withColumn("_cell", _cell(cols, side, groups))
    )
    cell_sizes = pts.groupBy("_cell").agg(F.count(F.lit(1)).alias("_cell_n"))
    near_n = neighbour_counts(pts, cols, eps, ng)
    nb = cut_lineage(
        pts.join(cell_sizes, "_cell")
        .join(near_n, ["_cell", *cols], "left")
        .withColumn("neighbours", F.greatest("_cell_n", "_near_n"))
        .withColumn("_core", F.col("neighbours") >= F.lit(min_samples))
        .select("_pid", *groups, *cols, "_cell", "neighbours", "_core")
    )
    cores = nb.filter("_core").select("_pid", "_cell", *cols)
    non_cores = nb.filter(~F.col("_core")).select("_pid", "_cell", *cols)
    edges = linked_cells(cores, cols, eps, ng)
    comps = connected_components(cores.select(F.col("_cell").alias("node")).distinct(), edges)
    first_core = (
        cores.join(comps.withColumnRenamed("node", "_cell"), "_cell")
        .groupBy("label").agg(F.min("_pid").alias("_first"))
    )
    numbered = global_index(first_core, ["_first"], "cluster")
    cell_cluster = cut_lineage(
        comps.join(numbered, "label").select(F.col("node").alias("_cell"), F.col("cluster").cast("int"))
    )
    # Border candidates: a core in the same cell, or a core neighbour in another cell.
    via_cell = non_cores.join(cell_cluster, "_cell").select("_pid", "cluster")
    via_pair = (
        _cell_pairs(non_cores, cores, cols, eps, ng, False)
        .join(cell_cluster.withColumnRenamed("_cell", "b_cell"), "b_cell")
        .select(F.col("a").alias("_pid"), "cluster")
    )
    border = via_cell.union(via_pair).groupBy("_pid").agg(F.min("cluster").alias("_border"))
    return (
        nb.join(cell_cluster.withColumnRenamed("cluster", "_core_cluster"), "_cell", "left")
        .join(border, "_pid", "left")
        .select(
            F.col("_pid").alias(id_col), *groups,
            F.when(F.col("_core"), F.col("_core_cluster"))
            .otherwise(F.coalesce(F.col("_border"), F.lit(-1))).cast("int").alias("cluster"),
            F.when(F.col("_core"), F.lit("core"))
            .when(F.col("_border").isNotNull(), F.lit("border"))
            .otherwise(F.lit("noise")).alias("kind"),
            F.col("neighbours").cast("long"),
        )
    )
