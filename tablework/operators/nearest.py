"""The nearest other rows of every row, over the whole table and exact, without comparing all pairs.

Space is cut into cells with about as many rows each.  Every row is compared
with those of its own cell, and the distance of the last of its ``k`` nearest
there is the radius within which others must be.  It then visits just the other
cells that this radius reaches, and only partners within it come back.

Rows with equal values are compared as one: of each such group only the ``k + 1``
smallest ids can be among anybody's nearest, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import checkpointed

_DIGITS = 6
_BEST = "best array<struct<distance: double, id: long>>"


class Cells:
    """Space cut in two again and again, each time across its widest side, at the median of a sample."""

    def __init__(self, points: np.ndarray, cells: int):
        self.sides: list[tuple[int, float, int, int]] = []  # column, bound, and the next cut (or ~cell) on either side
        self.count = 0
        self.root = self._cut(points, cells)

    def _cut(self, points: np.ndarray, cells: int) -> int:
        if cells > 1 and len(points) > 1:
            column = int(np.argmax(np.ptp(points, axis=0)))
            bound = float(np.median(points[:, column]))
            low = points[:, column] < bound
            if low.any():
                left, right = self._cut(points[low], cells // 2), self._cut(points[~low], cells - cells // 2)
                self.sides.append((column, bound, left, right))
                return len(self.sides) - 1
        self.count += 1
        return ~(self.count - 1)

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells that lie at most the row's radius apart in every column."""
        rows, cells, todo = [], [], [(self.root, np.arange(len(points)))]
        while todo:
            at, which = todo.pop()
            if at < 0:
                rows.append(which)
                cells.append(np.full(len(which), ~at))
            elif len(which):
                column, bound, left, right = self.sides[at]
                value, reach = points[which, column], radius[which]
                todo += [(left, which[value - reach < bound]), (right, which[value + reach >= bound])]
        return np.concatenate(rows), np.concatenate(cells)


def _points(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.column_stack([table.column(f"x{n}").to_numpy() for n in range(width)]).reshape(-1, width)


def _lists(row: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """The values of each row as a list; ``row`` is in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _nearest(queries: pa.Table, others: pa.Table, width: int, most: int, radius: np.ndarray | float = np.inf) -> pa.ListArray:
    """For each query a list of the ``most`` nearest ids of ``others`` within its radius, by rounded distance and id."""
    a, b = _points(queries, width), _points(others, width)
    radius = np.broadcast_to(radius, len(a))
    ids = others.column("ids").combine_chunks()
    sizes = ids.value_lengths().to_numpy().astype(np.int64)
    flat, starts = ids.flatten().to_numpy(), np.cumsum(sizes) - sizes
    found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    step = max(1, 4_000_000 // max(1, len(b)))
    for at in range(0, len(a), step):
        part = a[at:at + step]
        square = np.zeros((len(part), len(b)))
        for column in range(width):
            square += np.subtract.outer(part[:, column], b[:, column]) ** 2
        distance = np.round(np.sqrt(square), _DIGITS)
        last = np.partition(distance, min(most, len(b)) - 1, axis=1)[:, min(most, len(b)) - 1]
        row, other = np.nonzero(distance <= np.minimum(last, radius[at:at + step])[:, None])  # ties for the last place included
        times = sizes[other]
        row, near = np.repeat(row, times), np.repeat(distance[row, other], times)
        id_ = flat[np.repeat(starts[other] - np.cumsum(times) + times, times) + np.arange(len(row))]
        order = np.lexsort((id_, near, row))
        row, near, id_ = row[order], near[order], id_[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < most
        found.append((at + row[best], near[best], id_[best]))
    row, near, id_ = map(np.concatenate, zip(*found))
    return _lists(row, pa.StructArray.from_arrays([pa.array(near), pa.array(id_)], ["distance", "id"]), len(a))


def nearest_rows(
    df: DataFrame, id_column: str, columns: Sequence[str], k: int = 5, cell_rows: int = 2000, most_cells: int = 1 << 14,
) -> DataFrame:
    """``id``, ``rank``, ``other`` and ``distance``: the ``k`` nearest other rows of every row.

    Distances are Euclidean, rounded to 6 decimals; ties go to the smaller id.
    Rows with a value in ``columns`` that is NULL or not finite take no part.
    The cells' bounds come from a sample of about ten rows a cell, which affects
    only how even they are.  Each task needs memory for a cell's rows.
    """
    width, names = len(columns), [f"x{n}" for n in range(len(columns))]
    value = [F.col(c).cast("double") for c in columns]
    finite = F.forall(F.array(*value), lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    # adding 0 turns -0 into 0
    rows = checkpointed(df.where(finite).select(F.col(id_column).cast("long").alias("id"), *[(v + 0.0).alias(n) for v, n in zip(value, names)]))
    # a limit on the row number keeps the best rows before the shuffle already
    alike = Window.partitionBy(*names)
    few = rows.withColumn("place", F.row_number().over(alike.orderBy("id"))).where(F.col("place") <= k + 1)
    # windows over the same columns share one shuffle; an aggregation by them would add another
    vectors = checkpointed(few.withColumn("ids", F.array_sort(F.collect_list("id").over(alike))).where("place = 1").select(
        *names, "ids", F.monotonically_increasing_id().alias("uid")))
    count = vectors.count()
    cells = min(most_cells, max(1, count // cell_rows))
    sample = vectors.select(*names).sample(min(1.0, 10 * cells / max(count, 1)), seed=1).toPandas().to_numpy(float).reshape(-1, width)
    space = Cells(sample, cells)

    def placed(batches):
        # on a bound a radius of 0 reaches only the upper side, so each vector has one home
        for batch in batches:
            row, cell = space.within(_points(batch, width), np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(row)) for c in batch.columns], pa.array(cell, pa.int64())],
                                             [*batch.schema.names, "cell"])

    def at_home(cell):
        best = _nearest(cell, cell, width, k + 1)
        found = best.value_lengths().to_numpy()
        last = best.flatten().field("distance").to_numpy()[np.cumsum(found) - 1]
        # the last distance is rounded, so others may be a little farther
        radius = np.where(found > k, last * (1 + 1e-9) + 2 * 10.0 ** -_DIGITS, np.inf)
        row, to = space.within(_points(cell, width), radius)
        away = np.flatnonzero(to != cell.column("cell")[0].as_py())
        away = away[np.argsort(row[away])]
        visits = _lists(row[away], pa.array(to[away], pa.int64()), len(cell))
        return cell.append_column("best", best).append_column("radius", pa.array(radius)).append_column("visits", visits)

    def elsewhere(visitors, cell):
        best = _nearest(visitors, cell, width, k + 1, visitors.column("radius").to_numpy())
        return pa.table({"uid": visitors.column("uid"), "best": best}).filter(pc.greater(pc.list_value_length(best), 0))

    fields = f"{', '.join(f'{n} double' for n in names)}, ids array<long>, uid long, cell long"
    home = vectors.select(*names, "ids", "uid").mapInArrow(placed, fields)
    near = checkpointed(home.groupBy("cell").applyInArrow(at_home, f"{fields}, {_BEST}, radius double, visits array<long>"))
    visits = near.select(*names, "uid", "radius", F.explode("visits").alias("cell"))
    far = visits.groupBy("cell").cogroup(near.select(*names, "ids", "cell").groupBy("cell")).applyInArrow(elsewhere, f"uid long, {_BEST}")
    more = far.groupBy("uid").agg(F.flatten(F.collect_list("best")).alias("more"))
    best = F.slice(F.array_sort(F.concat("best", F.coalesce("more", F.array()))), 1, k + 1)
    # the lists of vectors without visits are final
    lists = checkpointed(near.where(F.size("visits") == 0).select(*names, "ids", "best").unionByName(
        near.where(F.size("visits") > 0).join(more, "uid", "left").select(*names, "ids", best.alias("best"))))
    # ids holds all rows of a vector unless it is full
    listed = lists.where(F.size("ids") <= k).select(F.explode("ids").alias("id"), "best").unionByName(
        rows.join(lists.where(F.size("ids") > k).hint("merge"), names).select("id", "best"))
    # every row takes the list of its values without itself
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("id")), 1, k)
    return listed.select("id", F.posexplode(others).alias("at", "b")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("other"), F.col("b.distance").alias("distance"))
