"""The exact eps-distance join, run as a grid equi-join plus a distance filter.

Plan, for R and S of any size:

1. Keep usable rows. Copy each R point to the cells of its widened envelope and
   put each S point in its home cell (see ``proxigrid.operators.grid``).
2. Count both raw inputs in one small job (file scans answer it from metadata).
   If S has at most ``broadcast_max_rows`` rows, or R's rows times the most
   copies one point can have stay below it, that count is the proof of the
   side's size: it is broadcast and the other side streams past it, spread over
   the scan's tasks however skewed the cells are.
3. Otherwise both sides shuffle on the cell. Before that, a per-cell load table
   (rows of each side per cell, pre-aggregated on the map side) finds the cells
   whose comparisons exceed a threshold. The threshold is at least
   ``total comparisons / max_hot_cells``, so there are never more than
   ``max_hot_cells`` such cells and their table is broadcast safely. Each hot cell
   is split into a x b sub-tasks: R rows are hashed into a buckets and copied b
   times, S rows hashed into b buckets and copied a times, so every (R row, S row)
   of the cell still meets exactly once while no task does more than about the
   threshold of comparisons.
   All joins use one packed long key per cell and confirm both indexes, so
   indexes beyond 32 bits cannot mix cells.
   The shuffle has a partition for every ``ROWS_PER_TASK`` rows, so a task's
   memory does not grow with the input.
4. Keep pairs with distance <= eps. ``distance_join`` returns one row per
   (r_id, s_id) holding the smallest distance. Only ids with several rows can meet
   more than once. Each of their rows carries all places of its id, so the task that
   finds a pair can tell whether another pair of places is nearer and drops it then.
   No row per pair is shuffled. Only ids with very many rows, and small inputs, have
   their pairs grouped instead.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.functions.points import is_usable, pair_distance, prefix_side_columns, usable_points
from proxigrid.operators.lookup import DEFAULT_LOOKUP_MAX_ROWS, spread
from proxigrid.operators.grid import Grid, assign_home_cell, max_join_copies, replicate_for_join, validate_parameters
from proxigrid.session import work_dir

CELL_KEYS = ["cell_x", "cell_y"]
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
#: Comparisons in one cell that one task does. At a place that many points share, each one finds a pair that the task may have to group.
DEFAULT_SPLIT_BUDGET = 2_000_000
DEFAULT_MAX_HOT_CELLS = 100_000
#: Rows of both sides, copies included, that one task of a shuffled join sorts.
ROWS_PER_TASK = 250_000
#: An id with at most so many rows has its places carried by each of them.
FEW_ROWS = 16
#: Inputs that cannot form more pairs of rows have all their pairs grouped, which starts fewer jobs.
FEW_PAIRS = 1_000_000_000
_BUCKET_SEED = 42


def _usable_with(df: DataFrame, extra: list[str]) -> DataFrame:
    if not extra:
        return usable_points(df)
    return df.where(is_usable()).select(
        F.col("id").cast("long").alias("id"), F.col("lon").cast("double").alias("lon"),
        F.col("lat").cast("double").alias("lat"), *extra)


def tag_join_sides(r: DataFrame, s: DataFrame, grid: Grid, r_extra: list[str] | None = None,
                   s_extra: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """R copies in the cells of their widened envelopes and S rows in their home cells, with prefixed columns.

    Extra columns named in r_extra / s_extra ride along unchanged.
    """
    r_cells = prefix_side_columns(replicate_for_join(_usable_with(r, r_extra or []), grid), "r", (*(r_extra or []), *CELL_KEYS))
    s_cells = prefix_side_columns(assign_home_cell(_usable_with(s, s_extra or []), grid), "s", (*(s_extra or []), *CELL_KEYS))
    return r_cells, s_cells


def candidate_pairs(r_cells: DataFrame, s_cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Inner equi-join of R copies and S rows that share a cell (or any other key list)."""
    return r_cells.join(s_cells, keys or CELL_KEYS, "inner")


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """One row per (r_id, s_id), keeping the smallest distance."""
    return pairs.groupBy("r_id", "s_id").agg(F.min("distance").alias("distance"))


def _input_rows(r: DataFrame, s: DataFrame) -> tuple[int, int]:
    """Row counts of both raw inputs in one job; projecting no column lets file scans count from metadata."""
    rows = (
        r.select(F.lit(0).alias("side")).unionByName(s.select(F.lit(1).alias("side")))
        .groupBy("side").count().collect()
    )
    got = {row["side"]: row["count"] for row in rows}
    return got.get(0, 0), got.get(1, 0)


def keyed_join(left: DataFrame, right: DataFrame, broadcast_right: bool, broadcast_left: bool = False,
                extra_keys: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Equi-join on the packed key, confirming both indexes so keys that collide never match.

    Both sides carry cell_x, cell_y (and any ``extra_keys``); the result keeps the
    left side's copies of them and every other column of both sides. ``partitions``
    sets the number of tasks of a shuffled join.
    """
    extra = list(extra_keys or [])
    shared = ["cell_x", "cell_y", *extra]
    lk = left.select("*", _packed("cell_x", "cell_y").alias("_l_key"))
    rk = right.select(*[F.col(c).alias(f"_r_{c}") if c in shared else F.col(c) for c in right.columns],
                      _packed("cell_x", "cell_y").alias("_r_key"))
    if broadcast_right:
        rk = F.broadcast(rk)
    if broadcast_left:
        lk = F.broadcast(lk)
    if partitions:
        lk = lk.repartition(partitions, "_l_key", *extra).hint("merge")
        rk = rk.repartition(partitions, "_r_key", *[f"_r_{k}" for k in extra])
    same_cell = (F.col("cell_x").bitwiseXOR(F.col("_r_cell_x"))
                 .bitwiseOR(F.col("cell_y").bitwiseXOR(F.col("_r_cell_y")))) == 0
    cond = F.col("_l_key") == F.col("_r_key")
    for k in extra:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    keep = [*left.columns, *[c for c in right.columns if c not in shared]]
    return lk.join(rk, cond & same_cell, "inner").select(*keep)


def _packed(x: str, y: str) -> F.Column:
    return F.shiftleft(F.col(x), 32).bitwiseXOR(F.col(y).bitwiseAND(F.lit(0xFFFFFFFF)))


def cell_loads(r_cells: DataFrame, s_cells: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per cell holding both sides: R copies, S rows and their product, the comparisons it costs.

    ``tasks`` sets how many tasks share the cells, which may be nearly as many as the points.
    """
    one, none = F.lit(1), F.lit(None).cast("int")
    # both sides are counted in one pass: a join of two counts would hold and sort each of them
    rows = r_cells.select(*CELL_KEYS, one.alias("r"), none.alias("s")).unionByName(s_cells.select(*CELL_KEYS, none.alias("r"), one.alias("s")))
    if tasks:
        rows = rows.repartition(tasks, *CELL_KEYS)
    loads = rows.groupBy(*CELL_KEYS).agg(F.count("r").alias("r_copies"), F.count("s").alias("s_rows"))
    return loads.where("r_copies > 0 AND s_rows > 0").withColumn("candidates", F.col("r_copies") * F.col("s_rows"))


def hot_cell_splits(loads: DataFrame, threshold: float) -> DataFrame:
    """For cells costing more than threshold comparisons, how many buckets to cut each side into."""
    m = F.ceil(F.col("candidates") / F.lit(float(threshold)))
    a = F.greatest(F.lit(1), F.least(m, F.round(F.sqrt(m * F.col("r_copies") / F.col("s_rows"))).cast("long")))
    return (
        loads.where(F.col("candidates") > F.lit(float(threshold)))
        .withColumn("r_split", a.cast("int"))
        .withColumn("s_split", F.ceil(m / F.col("r_split")).cast("int"))
        .select(*CELL_KEYS, "r_split", "s_split")
    )


def _salted_join(r_cells: DataFrame, s_cells: DataFrame, splits: DataFrame, partitions: int) -> DataFrame:
    hot = F.broadcast(splits)
    r_s = F.coalesce(F.col("r_split"), F.lit(1))
    s_s = F.coalesce(F.col("s_split"), F.lit(1))
    r_keyed = (
        r_cells.join(hot, CELL_KEYS, "left")
        .withColumn("r_bucket", F.pmod(F.xxhash64("r_id", "r_lon", "r_lat", F.lit(_BUCKET_SEED)), r_s.cast("long")))
        .withColumn("s_bucket", F.explode(F.sequence(F.lit(0).cast("long"), (s_s - 1).cast("long"))))
        .drop("r_split", "s_split")
    )
    s_keyed = (
        s_cells.join(hot, CELL_KEYS, "left")
        .withColumn("s_bucket", F.pmod(F.xxhash64("s_id", "s_lon", "s_lat", F.lit(_BUCKET_SEED)), s_s.cast("long")))
        .withColumn("r_bucket", F.explode(F.sequence(F.lit(0).cast("long"), (r_s - 1).cast("long"))))
        .drop("r_split", "s_split")
    )
    joined = keyed_join(r_keyed, s_keyed, False, extra_keys=["r_bucket", "s_bucket"], partitions=partitions)
    return joined.drop("r_bucket", "s_bucket")


def _spread(df: DataFrame) -> DataFrame:
    """Spread the side that streams past a broadcast over the cores, before its copies are made."""
    return spread(df, ["id", "lon", "lat"])


def _broadcast_limit(spark, requested: int | None) -> int:
    if requested is not None:
        return requested
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB").strip() == "-1":
        return 0
    return DEFAULT_BROADCAST_MAX_ROWS


def matched_pairs(r: DataFrame, s: DataFrame, grid: Grid, *, broadcast_max_rows: int | None = None,
                  split_budget: float = DEFAULT_SPLIT_BUDGET, max_hot_cells: int = DEFAULT_MAX_HOT_CELLS,
                  keep_columns: bool = False, r_extra: list[str] | None = None,
                  s_extra: list[str] | None = None, rows: tuple[int, int] | None = None) -> DataFrame:
    """Every (R row, S row) within eps, before removing repeats: r_id, s_id, distance.

    With ``keep_columns`` the coordinates of both rows are kept too, and columns
    named in ``r_extra`` / ``s_extra`` are carried from the inputs. The strategy
    (broadcast, plain shuffle or salted shuffle) is chosen from exact counts, or from
    the most ``rows`` that each side can have; see the module docstring.
    """
    limit = _broadcast_limit(r.sparkSession, broadcast_max_rows)
    n_r, n_s = rows or _input_rows(r, s)
    r_copies_bound = n_r * max_join_copies(grid)
    if n_r == 0 or n_s == 0:
        r_cells, s_cells = tag_join_sides(r, s, grid, r_extra, s_extra)
        joined = keyed_join(r_cells.limit(0), s_cells.limit(0), False)
    elif n_s <= limit and n_s <= r_copies_bound:
        r_cells, s_cells = tag_join_sides(_spread(r), s, grid, r_extra, s_extra)
        joined = keyed_join(r_cells, s_cells, broadcast_right=True)
    elif r_copies_bound <= limit:
        r_cells, s_cells = tag_join_sides(r, _spread(s), grid, r_extra, s_extra)
        joined = keyed_join(r_cells, s_cells, broadcast_right=False, broadcast_left=True)
    else:
        r_cells, s_cells = tag_join_sides(r, s, grid, r_extra, s_extra)
        loads = cell_loads(r_cells, s_cells, tasks_for(r.sparkSession, n_r + n_s)).persist(StorageLevel.MEMORY_AND_DISK)
        total, peak, copies = loads.agg(F.sum("candidates"), F.max("candidates"), F.sum("r_copies")).first()
        total, peak = total or 0, peak or 0
        partitions = tasks_for(r.sparkSession, n_r + (copies or 0) + n_s)
        threshold = max(float(split_budget), math.ceil(total / max(1, max_hot_cells)))
        if peak <= threshold:
            joined = keyed_join(r_cells, s_cells, False, partitions=partitions)
        else:
            # at most max_hot_cells rows by the choice of threshold; computed once, then broadcast
            splits = hot_cell_splits(loads, threshold).persist(StorageLevel.MEMORY_AND_DISK)
            splits.count()
            joined = _salted_join(r_cells, s_cells, splits, partitions)
        loads.unpersist()
    cols = ["r_id", "s_id"]
    if keep_columns:
        cols = ["r_id", "r_lon", "r_lat", "s_id", "s_lon", "s_lat"]
    d = pair_distance(F.col("r_lon"), F.col("r_lat"), F.col("s_lon"), F.col("s_lat"))
    out = joined.select(*cols, d.alias("distance"), *(r_extra or []), *(s_extra or []))
    return out.where(F.col("distance") <= F.lit(float(grid.eps)))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks of a shuffle of so many rows: as the session sets them, or more to keep each one small."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def repeated_ids(r: DataFrame, s: DataFrame, tasks: int) -> tuple[DataFrame, dict[tuple[int, bool], tuple[int, int]]]:
    """Ids with more than one usable row: side (0 for R, 1 for S), id and whether they have ``many`` rows.

    Also returns, for each side and value of ``many``, how many ids those are and how many rows they have.
    """
    work_dir(r.sparkSession)
    ids = r.select(F.lit(0).alias("side"), "id").unionByName(s.select(F.lit(1).alias("side"), "id"))
    # most ids stand alone, so counting them before the shuffle would not make it smaller
    again = (ids.repartition(tasks, "side", "id").groupBy("side", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("many", F.col("n") > FEW_ROWS).checkpoint())
    known = again.groupBy("side", "many").agg(F.count("id").alias("ids"), F.sum("n").alias("n")).collect()
    return again, {(x.side, x.many): (x.ids, x.n) for x in known}


def with_places(points: DataFrame, name: str) -> DataFrame:
    """One row for each distinct place of an id, which carries all its places in a column ``name``."""
    # adding zero makes -0.0 the same place as 0.0
    place = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) for c in ("lon", "lat")])
    return (points.groupBy("id").agg(F.collect_set(place).alias(name))
            .select("id", F.explode(name).alias("_at"), name).select("id", "_at.lon", "_at.lat", name))


def nearest_places(matched: DataFrame, r_places: str, s_places: str) -> DataFrame:
    """Of the rows of two ids within eps, the nearest pair only: r_id, s_id, distance.

    The columns ``r_places`` and ``s_places`` hold all places of an id, or null for an id with one place.
    """
    def places(name: str, side: str) -> F.Column:
        return F.coalesce(name, F.array(F.struct(F.col(f"{side}_lon").alias("lon"), F.col(f"{side}_lat").alias("lat"))))

    def ranked(distance: F.Column, *place: F.Column) -> F.Column:
        return F.struct(distance.alias("distance"), *[c.alias(f"c{i}") for i, c in enumerate(place)])

    every = F.flatten(F.transform(places(r_places, "r"), lambda p: F.transform(places(s_places, "s"), lambda q: ranked(
        pair_distance(p.lon, p.lat, q.lon, q.lat), p.lon, p.lat, q.lon, q.lat))))
    own = ranked(F.col("distance"), *[F.col(c) for c in ("r_lon", "r_lat", "s_lon", "s_lat")])
    return matched.where(F.array_min(every) == own).select("r_id", "s_id", "distance")


def distance_join(r: DataFrame, s: DataFrame, eps: float, cell_factor: float = 4,
                  origin: tuple[float, float] = (0.0, 0.0), **strategy) -> DataFrame:
    """The exact eps-distance join: one row per distinct (r_id, s_id) within eps, with the smallest distance.

    The result does not depend on the cell factor, origin or strategy settings,
    which only change the cost.
    """
    validate_parameters(eps, cell_factor)
    grid = Grid(eps, cell_factor, origin[0], origin[1])
    n_r, n_s = _input_rows(r, s)
    r, s = usable_points(r), usable_points(s)
    if n_r + n_s <= _broadcast_limit(r.sparkSession, strategy.get("broadcast_max_rows")) and n_r * n_s <= FEW_PAIRS:
        return distinct_pairs(matched_pairs(r, s, grid, rows=(n_r, n_s), **strategy))
    again, known = repeated_ids(r, s, tasks_for(r.sparkSession, n_r + n_s))

    def listed(points: DataFrame, side: int, how: str, *many: bool) -> DataFrame:
        """The rows whose id is (left_semi) or is not (left_anti) among the repeated ones of these kinds."""
        n = sum(known.get((side, m), (0, 0))[0] for m in many)
        if not n:
            return points if how == "left_anti" else points.limit(0)
        ids = again.where((F.col("side") == side) & F.col("many").isin(*many)).select("id")
        return points.join(F.broadcast(ids) if n <= DEFAULT_LOOKUP_MAX_ROWS else ids, "id", how)

    def swapped(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("s_id").alias("r_id"), F.col("r_id").alias("s_id"), "distance")

    # distance has no direction, so the few rows of repeated ids always take the place of S, which needs no copies
    r_once, s_once = listed(r, 0, "left_anti", True, False), listed(s, 1, "left_anti", True, False)
    found = [matched_pairs(r_once, s_once, grid, rows=(n_r, n_s), **strategy)]
    r_few, s_few = with_places(listed(r, 0, "left_semi", False), "r_places"), with_places(listed(s, 1, "left_semi", False), "s_places")
    no_places = F.lit(None).cast(r_few.schema["r_places"].dataType)
    if (0, False) in known:
        s_any = s_once.withColumn("s_places", no_places)
        if (1, False) in known:
            s_any = s_any.unionByName(s_few)
        found.append(swapped(nearest_places(matched_pairs(
            s_any, r_few, grid, rows=(n_s, known[0, False][1]), keep_columns=True, r_extra=["s_places"], s_extra=["r_places"], **strategy),
            "s_places", "r_places")))
    if (1, False) in known:
        found.append(nearest_places(matched_pairs(
            r_once.withColumn("r_places", no_places), s_few, grid, rows=(n_r, known[1, False][1]), keep_columns=True,
            r_extra=["r_places"], s_extra=["s_places"], **strategy), "r_places", "s_places"))
    grouped = []
    if (0, True) in known:
        r_many = listed(r, 0, "left_semi", True).distinct()
        grouped.append(swapped(matched_pairs(s, r_many, grid, rows=(n_s, known[0, True][1]), **strategy)))
    if (1, True) in known:
        s_many = listed(s, 1, "left_semi", True).distinct()
        grouped.append(matched_pairs(listed(r, 0, "left_anti", True), s_many, grid, rows=(n_r, known[1, True][1]), **strategy))
    if grouped:
        found.append(distinct_pairs(reduce(DataFrame.unionByName, grouped)))
    return reduce(DataFrame.unionByName, found)
