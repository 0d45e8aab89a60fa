"""Nearest-neighbour and radius joins on the sphere, as equi-joins on grid cells.

Points are mapped to unit vectors and bucketed in cubes, so neighbours are found
without special cases at the poles or the date line, and never by a cross product.

Nearest neighbour: the targets form a tree of cubes. A cube that holds many
targets is split in 64, and again where they are dense, so no lowest cube holds
more than a few. Each point walks down the tree: it keeps the cubes whose
targets may be closer than one it already knows, and looks into those only. So
a point meets about as many targets in a dense region as in a sparse one.

Radius joins: every target is replicated into the 27 cubes around its own, whose
side is the radius, and a point joins the targets of its own cube.

Means around points: the surroundings are compared among rows of one occasion only, such as
a day, as arrays sorted along the axis of the sphere. So no pair of ids that never meet is made.

Distances are haversine great-circle distances (radius 6371 km); ties go to
the lowest target id. Targets at the same position collapse to their lowest id
first, which also bounds the work at heavily repeated positions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundra import workspace
from tundra.functions.geo import chord, chord_for_km, haversine_km, unit_vector

# Offsets of the 27 cubes around (and including) a cube.
NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]

# Relative margin that keeps floating-point rounding from losing a match at the edge of a cube.
EDGE_MARGIN = 1e-9

# Levels of the tree of cubes below its top, whose cubes have side 1/2. Each level's side is a quarter of the last;
# the lowest is about 12 m.
DEPTH = 9

# A cube with more targets than this is split, unless it is of the lowest level.
CUBE_TARGETS = 64


def _with_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)


def _cell(prefix: str, h: float) -> list:
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(h)).cast("long").alias(f"c{a}") for a in "xyz"]


def _replicate(targets: DataFrame, h: float) -> DataFrame:
    """Each target once per cube of its 27-cube neighbourhood."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in NEIGHBOUR_OFFSETS])
    base = targets.select("*", *[F.floor(F.col(f"t{a}") / F.lit(h)).cast("long").alias(f"b{a}") for a in "xyz"])
    exploded = base.select("*", F.explode(offsets).alias("o"))
    return exploded.select(
        *targets.columns,
        (F.col("bx") + F.col("o.dx")).alias("cx"),
        (F.col("by") + F.col("o.dy")).alias("cy"),
        (F.col("bz") + F.col("o.dz")).alias("cz"),
    )


def _cube(level: Column) -> Column:
    """Number of the cube of ``level`` that holds a target: the level and 20 bits for each coordinate."""
    number = level.cast("long")
    for axis in "xyz":
        place = F.least(F.floor((F.col(f"t{axis}") + 1) * 2.0 ** (2 * DEPTH + 1)), F.lit(2 ** (2 * DEPTH + 2) - 1))
        number = F.shiftleft(number, 20).bitwiseOR(F.call_function("shiftright", place.cast("long"), (DEPTH - level) * 2))
    return number


# Rows of one task's group of occasions, and points whose surroundings are compared in one go.
OCCASION_ROWS = 50_000
STRIP = 256

POINT = ["lat", "lon", "px", "py", "pz"]


def _near() -> Column:
    """No target of the row's cube is closer to its point than this."""
    outside = [F.greatest(F.col(f"low.{a}") - F.col(f"p{a}"), F.col(f"p{a}") - F.col(f"high.{a}"), F.lit(0.0)) for a in "xyz"]
    return F.sqrt(outside[0] * outside[0] + outside[1] * outside[1] + outside[2] * outside[2])


def _far(one: Column) -> Column:
    """How far the row's point is from ``one`` target of a cube."""
    return chord(F.col("px"), F.col("py"), F.col("pz"), one["x"], one["y"], one["z"])


def _promising(seen: DataFrame) -> DataFrame:
    """Those rows of ``seen`` whose cube or target may be as near to the row's point as the closest target known to it."""
    return seen.where(F.col("near") <= F.col("known") * (1 + EDGE_MARGIN) + EDGE_MARGIN)


def target_cubes(targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of cubes over ``targets`` (tid, tlat, tlon, tx, ty, tz), and its targets by lowest cube.

    The tree has a row per cube (level, cube, parent, n, low, high, one): the number of its targets,
    the box around them, and one of them. Cubes below an unsplit one are left out.
    """
    leveled = targets.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level"))
    level = F.col("level")
    places = leveled.select("*", _cube(level).alias("cube"), F.when(level > 0, _cube(level - 1)).alias("parent"))
    box = lambda edge: F.struct(*[edge(f"t{a}").alias(a) for a in "xyz"])
    every = places.groupBy("level", "cube", "parent").agg(
        F.count(F.lit(1)).alias("n"),
        box(F.min).alias("low"),
        box(F.max).alias("high"),
        F.min(F.struct(*[F.col(f"t{a}").alias(a) for a in "xyz"])).alias("one"),
    )
    split = (F.col("n") > CUBE_TARGETS) & (F.col("level") < DEPTH)
    every = workspace.materialize(every.withColumn("split", split), "target-cubes")
    parents = every.where("split").select(F.col("cube").alias("parent"))
    tree = every.where("level = 0").unionByName(every.where("level > 0").join(parents, "parent", "left_semi"))
    lowest = tree.where("not split").select("cube")
    return tree, places.join(lowest, "cube", "left_semi").select("cube", "tid", "tlat", "tlon", "tx", "ty", "tz")


def nearest(points: DataFrame, targets: DataFrame, target_id: str = "target_id") -> DataFrame:
    """For each distinct (lat, lon) of ``points``: the nearest target's id and distance.

    ``points`` has columns ``lat`` and ``lon``; ``targets`` has ``lat``,
    ``lon`` and the id column named by ``target_id``. Rows with NULL or NaN
    coordinates are ignored. Returns (lat, lon, target_id, distance_km).
    """
    placed = lambda lat, lon: F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    tgt = (
        targets.select(F.col(target_id).alias("tid"), F.col("lat").alias("tlat"), F.col("lon").alias("tlon"))
        .where(placed("tlat", "tlon"))
        .groupBy("tlat", "tlon")
        .agg(F.min("tid").alias("tid"))
    )
    tree, members = target_cubes(_with_vector(tgt, "tlat", "tlon", "t"))
    members = workspace.materialize(members, "cube-targets")
    inside = tree.where("parent is not null").select("parent", F.col("cube").alias("inner"), "low", "high", "one")
    # The top level has 64 cubes at most, and there is one row per level.
    top = tree.where("parent is null").select("cube", "low", "high", "one").collect()
    splits = tree.where("split").agg(F.max("level")).first()[0]

    # Distinct by the vectors too, so that they are computed once, before the grouping.
    walk = _with_vector(points.select("lat", "lon").where(placed("lat", "lon")), "lat", "lon", "p").distinct()
    if not top:
        return walk.limit(0).select("lat", "lon", F.lit(None).cast(tgt.schema["tid"].dataType).alias(target_id), F.lit(0.0).alias("distance_km"))
    corner = lambda c: F.struct(*[F.lit(c[a]).alias(a) for a in "xyz"])
    highest = F.array(*[F.struct(F.lit(r["cube"]).alias("cube"), *[corner(r[k]).alias(k) for k in ("low", "high")]) for r in top])
    # Never NULL (no chord is longer than 2), or Spark would look for NULLs first and work out the distances twice;
    # and a step of its own, or they would be worked out again for each cube.
    known = F.coalesce(F.array_min(F.array(*[_far(corner(r["one"])) for r in top])), F.lit(2.0))
    walk = walk.withColumn("known", known).select(*POINT, "known", F.inline(highest))
    walk = _promising(walk.select(*POINT, "cube", _near().alias("near"), "known"))
    for _ in range(0 if splits is None else splits + 1):
        deeper = walk.join(inside, F.col("cube") == F.col("parent"), "left")
        # What a point knows from the level above rules out most cubes before the rows are shuffled and sorted by point.
        seen = _promising(
            deeper.select(
                *POINT,
                F.coalesce("inner", "cube").alias("cube"),
                F.when(F.col("inner").isNotNull(), _near()).otherwise(F.col("near")).alias("near"),
                F.least("known", _far(F.col("one"))).alias("known"),
            )
        )
        walk = _promising(seen.withColumn("known", F.min("known").over(Window.partitionBy("lat", "lon"))))
    # Only the few targets that can still be the nearest are sorted by point.
    apart = chord(*[F.col(c) for c in ("px", "py", "pz", "tx", "ty", "tz")])
    met = _promising(walk.join(members, "cube").withColumn("near", apart))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("tlat"), F.col("tlon"))
    best = met.groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("d"), "tid")).alias("b"))
    return workspace.materialize(best.select("lat", "lon", F.col("b.tid").alias(target_id), F.col("b.d").alias("distance_km")), "nearest")


def within(points: DataFrame, targets: DataFrame, km: float, point_id: str, target_id: str) -> DataFrame:
    """All (point_id, target_id, distance_km) with haversine distance <= ``km``.

    ``points`` has ``point_id``, ``lat``, ``lon``; ``targets`` has
    ``target_id``, ``lat``, ``lon``. Several rows per id (several positions) are allowed.
    """
    h = chord_for_km(km) * (1 + EDGE_MARGIN) + 1e-12
    p = _with_vector(
        points.select(F.col(point_id).alias("pid"), "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()),
        "lat",
        "lon",
        "p",
    )
    t = _with_vector(
        targets.select(F.col(target_id).alias("tid"), F.col("lat").alias("tlat"), F.col("lon").alias("tlon")).where(
            F.col("tlat").isNotNull() & F.col("tlon").isNotNull()
        ),
        "tlat",
        "tlon",
        "t",
    )
    cand = p.select("*", *_cell("p", h)).join(_replicate(t, h), ["cx", "cy", "cz"])
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("tlat"), F.col("tlon"))
    return cand.select(F.col("pid").alias(point_id), F.col("tid").alias(target_id), dist.alias("distance_km")).where(
        F.col("distance_km") <= F.lit(km)
    )


def pairs_within(points: np.ndarray, ids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of different ``ids`` with some points at most ``reach`` apart, both ways; points ascend by their last coordinate."""
    height = points[:, -1]
    first, second = [], []
    for at in range(0, len(points), STRIP):
        strip = points[at : at + STRIP]
        low = np.searchsorted(height, strip[0, -1] - reach, side="left")
        high = np.searchsorted(height, strip[-1, -1] + reach, side="right")
        apart = sum((strip[:, None, axis] - points[None, low:high, axis]) ** 2 for axis in range(points.shape[1]))
        i, j = np.nonzero(apart <= reach**2)
        first.append(ids[at + i])
        second.append(ids[low + j])
    a, b = np.concatenate(first), np.concatenate(second)
    a, b = a[a != b], b[a != b]
    if len(np.unique(ids)) < len(ids):
        a, b = np.unique(np.stack([a, b]), axis=1)
    return a, b


def means_within(values: DataFrame, positions: DataFrame, km: float, id_col: str, value: str, on: list[str]) -> DataFrame:
    """``values`` (``on``, id, value) plus ``n_near`` and ``mean_near``, over the other ids within ``km`` that have a value for the same ``on``.

    ``positions`` has the id, ``lat`` and ``lon``; an id with several positions is near whatever is near
    one of them, and counts once. There is one value per ``on`` and id. Rows with nothing near are left out.
    """
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    points = positions.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(id_col, x.alias("_x"), y.alias("_y"), z.alias("_z"))
    placed = workspace.materialize(values.select(*on, id_col, value).join(points, id_col), "placed-values")
    reach = chord_for_km(km)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(_occasion=rows.groupby(on, dropna=False).ngroup()).sort_values(["_occasion", "_z"], ignore_index=True)
        ids = rows.groupby(["_occasion", id_col]).ngroup().to_numpy()
        amounts = np.zeros(len(rows))
        amounts[ids] = rows[value]
        count, total = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        points = rows[["_x", "_y", "_z"]].to_numpy()
        starts = np.flatnonzero(np.diff(rows["_occasion"], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            a, b = pairs_within(points[start:end], ids[start:end], reach)
            np.add.at(count, a, 1)
            np.add.at(total, a, amounts[b])
        one = np.unique(ids, return_index=True)[1]
        one = one[count[ids[one]] > 0]
        near = count[ids[one]]
        return rows.iloc[one][[*on, id_col, value]].assign(n_near=near, mean_near=total[ids[one]] / near)

    group = F.pmod(F.xxhash64(*on), F.lit(placed.count() // OCCASION_ROWS + 1))
    kind = ", ".join(f"`{c}` {placed.schema[c].dataType.simpleString()}" for c in [*on, id_col, value])
    return placed.groupBy(group.alias("_group")).applyInPandas(lambda rows: compare(rows), f"{kind}, n_near long, mean_near double")


def radius_links(points: DataFrame, km: float, id_col: str = "id") -> DataFrame:
    """Edges (src, dst) whose connected components equal those of "some position of one id lies within
    ``km`` of some position of the other", without emitting every linked pair.

    Points sharing a small cube (side chord(km)/sqrt(3), so its diagonal stays
    within the radius) are all linked to each other; they are joined to the
    cube's smallest id instead (a star, linear in the points). Only distinct
    positions in different small cubes are compared, through the usual
    27-cube grid, and a match links the two cubes' smallest ids. Copies of one
    position therefore cost one comparison, however many ids they carry.
    """
    h = chord_for_km(km)
    small = h / math.sqrt(3.0) * (1 - EDGE_MARGIN)
    p = _with_vector(
        points.select(F.col(id_col).alias("id"), "lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()),
        "lat",
        "lon",
        "p",
    ).select("*", *[F.floor(F.col(f"p{a}") / F.lit(small)).cast("long").alias(f"s{a}") for a in "xyz"])
    cube = ["sx", "sy", "sz"]
    reps = p.groupBy(*cube).agg(F.min("id").alias("rep"))
    star = p.join(reps, cube).where(F.col("id") != F.col("rep")).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    positions = p.select(*cube, "lat", "lon", "px", "py", "pz").distinct().join(reps, cube)
    left = positions.select("*", *_cell("p", h))
    right = _replicate(
        positions.select(
            *[F.col(c).alias(f"o{c}") for c in cube],
            F.col("lat").alias("tlat"),
            F.col("lon").alias("tlon"),
            F.col("px").alias("tx"),
            F.col("py").alias("ty"),
            F.col("pz").alias("tz"),
            F.col("rep").alias("orep"),
        ),
        h,
    )
    other_cube = (F.col("sx") != F.col("osx")) | (F.col("sy") != F.col("osy")) | (F.col("sz") != F.col("osz"))
    cross = (
        left.join(right, ["cx", "cy", "cz"])
        .where(other_cube & (F.col("rep") < F.col("orep")))
        .where(haversine_km(F.col("lat"), F.col("lon"), F.col("tlat"), F.col("tlon")) <= F.lit(km))
        .select(F.col("rep").alias("src"), F.col("orep").alias("dst"))
        .distinct()
    )
    return star.unionByName(cross)
