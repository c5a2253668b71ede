"""Exact neighbour lists of points, and scores that compare a point with its neighbours.

Points are dealt to the cells of their nearest centres. A first look into the own cell bounds how far a
point's neighbours can be; only cells that can hold a closer one are searched then. Between two cells lies the
plane midway between their centres, and two points on either side of it are at least as far apart as their
distances to it add up to: this tells clusters apart in many dimensions too. Equal points are one point with a
count, and large cells are searched in blocks: no task grows with the number of copies or the density of a region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.aggs import materialize

#: Points of a cell that are compared with others at once.
CHUNK = 1 << 15
#: Most cells: a point is sent to each cell that it searches, so their number bounds the shuffle for each point.
_CELLS = 512
#: Points drawn for each cell to place its centre.
_DRAWN = 16
#: Distances that a task holds at once.
_DISTANCES = 1 << 20
#: Members among which a point without a bound looks for a first one.
_FIRST = 1024
#: More than rounding changes a squared distance by, as a share of the squared lengths of both vectors.
_ROUNDING = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between all rows of two matrices, at least (one product), and by how much each row of ``a`` may be above."""
    lengths = lambda m: (m * m).sum(axis=1, keepdims=True)
    own, others = lengths(a), lengths(b)
    left = np.hstack([-2.0 * a, own * (1 - _ROUNDING), np.ones_like(own)])
    right = np.hstack([b, np.ones_like(others), others * (1 - _ROUNDING)])
    return left @ right.T, 2 * _ROUNDING * (own[:, 0] + others.max(initial=0.0))


def _centres(drawn: np.ndarray, count: int) -> np.ndarray:
    """Centres of cells: ``count`` of the drawn points, moved twice to the middle of those nearest to them."""
    drawn = np.where(np.isfinite(drawn), drawn, 0.0)
    centres = drawn[:count].copy()
    for _ in range(2):
        nearest = _squares(drawn, centres)[0].argmin(axis=1)
        held, sums = np.bincount(nearest, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(sums, nearest, drawn)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def _from_centres(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with ``_squares`` of their points and all centres."""
    step, origin = max(1, _DISTANCES // len(centres)), centres.mean(axis=0)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, *_squares(_matrix(part.column("v")) - origin, centres - origin)


def _with_cell(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the number of the nearest centre."""
    for part, squares, _ in _from_centres(batches, centres):
        cells = pa.array(squares.argmin(axis=1).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*part.columns, cells], [*part.schema.names, "cell"])


def _from_planes(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with their cells and the points' distances to the planes between these and each cell, at least."""
    squares, above = _squares(centres - centres.mean(axis=0), centres - centres.mean(axis=0))
    gaps = np.sqrt(np.maximum(squares, 0.0) + above[:, None]) + np.finfo(float).tiny
    for part, squares, above in _from_centres(batches, centres):
        cells = part.column("cell").to_numpy()
        own = squares[np.arange(len(cells)), cells]
        with np.errstate(over="ignore"):
            yield part, cells, (squares - own[:, None] - above[:, None]) / (2 * gaps[cells])


def _margins(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The least distance of a cell's points to the plane between it and each other cell."""
    least = np.full((len(centres), len(centres)), np.inf)
    for _, cells, depths in _from_planes(batches, centres):
        order = np.argsort(cells, kind="stable")
        held, starts = np.unique(cells[order], return_index=True)
        if len(held):
            least[held] = np.fmin(least[held], np.fmin.reduceat(depths[order], starts, axis=0))
    cells, others = np.nonzero(least < np.inf)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(others.astype(np.int32)), pa.array(least[cells, others])], ["cell", "other", "margin"])


def _visits(batches: Iterator[pa.RecordBatch], centres: np.ndarray, margins: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Points with each other cell that can hold a point within their bound."""
    for part, cells, depths in _from_planes(batches, centres):
        visited = depths + margins.T[cells] <= part.column("bound").to_numpy()[:, None] * (1 + _ROUNDING)
        visited[np.arange(len(cells)), cells] = False
        rows, others = np.nonzero(visited)
        taken = [part.column(c).take(pa.array(rows)) for c in ("id", "v", "n", "bound")]
        yield pa.RecordBatch.from_arrays([*taken, pa.array(others.astype(np.int32))], ["id", "v", "n", "bound", "cell"])


def _close(table: pa.Table, k: int) -> pa.Table:
    """Pairs of a searching point and its k nearest members here, and those as near as the last, within its bound."""
    points = _matrix(table.column("v").combine_chunks())
    ids, n, bound = (table.column(c).to_numpy() for c in ("id", "n", "bound"))
    searches, known = table.column("searches").to_numpy(zero_copy_only=False), np.isfinite(points).all(axis=1)
    asked, held = np.flatnonzero(searches & known), np.flatnonzero(~searches & known)
    found = [(ids[:0], ids[:0], bound[:0], n[:0])]
    origin = points[held].sum(axis=0) / max(1, len(held))
    members, step = points[held] - origin, max(1, _DISTANCES // max(1, len(held)))
    for at in range(0, len(asked) if len(held) else 0, step):
        some = asked[at:at + step]
        squares, above = _squares(points[some] - origin, members)
        limit = bound[some] ** 2 * (1 + _ROUNDING)
        if len(held) > k and np.isinf(limit).any():
            # One more than k, as the point itself can be among them.
            limit = np.minimum(limit, np.partition(squares[:, :max(_FIRST, k + 1)], k, axis=1)[:, k] + above)
        rows, cols = np.divmod(np.flatnonzero(squares <= limit[:, None]), len(held))
        other = ids[some[rows]] != ids[held[cols]]
        rows, cols = rows[other], held[cols[other]]
        distance = np.sqrt(((points[some[rows]] - points[cols]) ** 2).sum(axis=1))
        order = np.lexsort((distance, rows))
        rows, cols, distance = rows[order], cols[order], distance[order]
        last = np.searchsorted(rows, rows) + k - 1
        full = last < np.searchsorted(rows, rows, side="right")
        near = ~full | (distance <= distance[np.where(full, last, 0)])
        found.append((ids[some[rows[near]]], ids[cols[near]], distance[near], n[cols[near]]))
    return pa.table(dict(zip(("id", "other", "distance", "n"), map(np.concatenate, zip(*found)))))


def _searched(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Close pairs (id, other, distance, n) of queries and members of the same cell, a block of both at a time."""
    blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias(name))
    chunk = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    sizes = blocks(members, "_m").join(blocks(queries, "_q"), "cell")
    columns = ["cell", "id", "v", "n", "bound"]
    held = members.join(sizes, "cell").select(*columns, F.lit(False).alias("searches"), chunk("_m").alias("m"), every("_q").alias("q"))
    asked = queries.join(sizes, "cell").select(*columns, F.lit(True).alias("searches"), every("_m").alias("m"), chunk("_q").alias("q"))
    return held.union(asked).groupBy("cell", "m", "q").applyInArrow(lambda block: _close(block, k), "id long, other long, distance double, n long")


def _with_reach(pairs: DataFrame, k: int) -> DataFrame:
    """Add ``reach``, the distance of the k-th nearest point, to pairs (id, other, distance, n); null with fewer."""
    nearer = Window.partitionBy("id").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)
    counted = pairs.withColumn("_n", F.sum("n").over(nearer))
    return counted.withColumn("reach", F.min(F.when(F.col("_n") >= k, F.col("distance"))).over(Window.partitionBy("id"))).drop("_n")


def neighbour_lists(points: DataFrame, k: int) -> DataFrame:
    """All neighbours of each point (id, v, n) that are no farther than its k-th nearest: id, other, distance, n, reach.

    Points are distinct vectors ``v`` of one length, of which there are ``n`` copies; copies are neighbours at
    distance 0, reported with ``other`` equal to ``id``. ``n`` of the result counts the copies of the other point
    and ``reach`` is the distance of the k-th nearest, null if there are fewer. A point without others has no rows.
    """
    count = F.col("n").cast("long").alias("n")
    points = materialize(points.select("id", F.col("v").cast("array<double>").alias("v"), count, F.lit(float("inf")).alias("bound")))
    cells = max(1, min(_CELLS, round(points.count() ** 0.5)))
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(_DRAWN * cells).select("v").collect()
    schema = "id long, v array<double>, n long, bound double, cell int"
    if not drawn:
        return points.select("id", F.col("id").alias("other"), F.col("bound").alias("distance"), "n", F.col("bound").alias("reach"))
    centres = _centres(np.array([row.v for row in drawn], dtype=float).reshape(len(drawn), -1), cells)
    members = materialize(points.mapInArrow(lambda b: _with_cell(b, centres), schema))
    least = members.mapInArrow(lambda b: _margins(b, centres), "cell int, other int, margin double")
    least = least.groupBy("cell", "other").agg(F.min("margin").alias("margin")).toArrow()
    margins = np.full((len(centres), len(centres)), np.inf)
    margins[least.column("cell").to_numpy(), least.column("other").to_numpy()] = least.column("margin").to_numpy()
    own = points.filter("n > 1").select("id", F.col("id").alias("other"), F.lit(0.0).alias("distance"), (F.col("n") - 1).alias("n"))
    near = materialize(_searched(members, members, k).union(own))
    bounds = _with_reach(near, k).groupBy("id").agg(F.min("reach").alias("_reach"))
    bounded = members.join(bounds, "id", "left").select("id", "v", "n", F.coalesce("_reach", "bound").alias("bound"), "cell")
    visits = bounded.mapInArrow(lambda b: _visits(b, centres, margins), schema)
    far = _searched(members, materialize(visits), k)
    found = _with_reach(near.union(far), k)
    return found.filter(F.col("reach").isNull() | (F.col("distance") <= F.col("reach")))


def local_outlier_factor(points: DataFrame, k: int) -> DataFrame:
    """How much sparser the surroundings of each point (id, v, n) are than those of its neighbours: id, lof.

    About 1 amid equals, and higher the more a point stands apart, whatever the density of its region. The
    neighbour lists are joined with the neighbours' own reach, then with their own densities. The factor is
    null where a density would be infinite (more than k equal points) or with fewer than k other points.
    """
    lists = materialize(neighbour_lists(points, k))
    reach = lists.groupBy(F.col("id").alias("other")).agg(F.min("reach").alias("_reach"))
    away = F.greatest("distance", "_reach")
    sums = lists.join(reach, "other").groupBy("id").agg(F.sum("n").alias("_n"), F.sum(away * F.col("n")).alias("_away"), F.min("reach").alias("_own"))
    density = materialize(sums.select("id", F.when((F.col("_away") > 0) & F.col("_own").isNotNull(), F.col("_n") / F.col("_away")).alias("density")))
    others = density.select(F.col("id").alias("other"), F.col("density").alias("_density"))
    around = lists.join(others, "other").groupBy("id").agg(
        F.when(F.bool_and(F.col("_density").isNotNull()), F.sum(F.col("_density") * F.col("n")) / F.sum("n")).alias("_around")
    )
    scores = density.join(around, "id").select("id", (F.col("_around") / F.col("density")).alias("lof"))
    return points.select("id").join(scores, "id", "left")
