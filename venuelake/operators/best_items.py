"""The best items of every user of a factor model, without scoring every user with every item.

A user's order of the items depends only on the direction of the user's factors.  Users are put into cells
of similar directions.  As no factor is negative, the smallest and the largest factors of a cell give each
item a least and a highest score there, and an item whose highest score is below the least scores of enough
others can't be among the best of any user of the cell.  What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells are this fine in each of the first CELL_FACTORS factors, so their number doesn't grow with the users.
CELL_STEPS = 8
CELL_FACTORS = 4
# Users of a cell handled by one task at a time, and users scored together.
CELL_USERS = 20_000
SCORED_TOGETHER = 64
# Scores are single precision, so closer ones may tie.
ROUNDING = 1e-6


def _within_reach(items: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the items that may be among the ``wanted`` best of a direction between ``low`` and ``high``."""
    if len(items) <= wanted or not high.any():  # without any factor all items tie, and the first ones win
        return np.arange(min(len(items), wanted))
    bound = np.partition(items @ low, len(items) - wanted)[len(items) - wanted]
    return np.flatnonzero(items @ high >= bound * (1 - ROUNDING))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype("float64")


def _best_of_cell(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """The ``wanted`` best of ``items`` for each of ``users``, ties to the lower item."""
    items = items.sort_values("item")
    ids, v = items["item"].to_numpy(), _matrix(items["features"])
    names, wanted = users["user"].to_numpy(), users["wanted"].to_numpy()
    u, directions = _matrix(users["features"]), _matrix(users["direction"])
    found = []
    waiting = [(np.arange(len(u)), np.arange(len(v)))]
    while waiting:
        some, near = waiting.pop()
        low, high, most = directions[some].min(0), directions[some].max(0), wanted[some].max()
        near = near[_within_reach(v[near], low, high, most)]
        if len(some) > SCORED_TOGETHER and (high > low).any():
            some = some[np.argsort(directions[some, np.argmax(high - low)], kind="stable")]
            waiting += [(half, near) for half in np.array_split(some, 2)]
            continue
        for some in np.array_split(some, -(-len(some) // SCORED_TOGETHER)):
            scores = (u[some] @ v[near].T).astype("float32")
            order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            row, place = np.nonzero(np.arange(order.shape[1]) < wanted[some][:, None])
            column = order[row, place]
            found.append((names[some][row], ids[near][column], scores[row, column]))
    return pd.DataFrame(dict(zip(("user", "item", "score"), map(np.concatenate, zip(*found)))))


def best_items(user_factors: DataFrame, item_factors: DataFrame, wanted: DataFrame) -> DataFrame:
    """``user, item, score`` of the items with the highest products of factors for each user.

    The factors have ``id`` and ``features``, none negative; ``wanted`` says how many items each ``user``
    gets.  Equal scores go to the lower item.
    """
    total = F.aggregate("features", F.lit(0.0), lambda a, x: a + x)
    steps = F.transform(F.slice("direction", 1, CELL_FACTORS), lambda x: F.floor(x * CELL_STEPS).cast("string"))
    users = (user_factors.withColumnRenamed("id", "user").join(wanted, "user").withColumn("_total", total)
             .withColumn("direction", F.transform("features", lambda x: F.when(F.col("_total") > 0, x / F.col("_total")).otherwise(0.0)))
             .withColumn("cell", F.concat_ws(" ", F.floor(F.log2("wanted")).cast("string"), (F.col("_total") > 0).cast("string"), steps))
             .select("user", "wanted", "features", "direction", "cell").checkpoint())
    factors = users.select(F.size("features")).first()
    sides = [f(F.col("direction")[i]) for f in (F.min, F.max) for i in range(factors[0] if factors else 0)]
    cells = [(r[0], r[1], r[2], *np.array(r[3:], dtype="float64").reshape(2, -1)) for r in users.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / CELL_USERS).cast("int"), F.max("wanted"), *sides).collect()]

    def near_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([pd.DataFrame({"id": [], "features": []}), *batches]).sort_values("id")
        if len(items):
            v = _matrix(items["features"])
            for cell, parts, most, low, high in cells:
                near = items.iloc[_within_reach(v, low, high, most)]
                yield pd.DataFrame({"cell": cell, "parts": parts, "item": near["id"].astype("int32"), "features": near["features"]})

    near = (item_factors.select("id", "features")
            .mapInPandas(near_cells, "cell string, parts int, item int, features array<float>")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    parts = F.create_map(*[F.lit(x) for c in cells for x in c[:2]]) if cells else F.create_map()
    users = users.withColumn("part", F.pmod(F.xxhash64("user"), parts[F.col("cell")]).cast("int") if cells else F.lit(0))
    return (users.groupBy("cell", "part").cogroup(near.groupBy("cell", "part"))
            .applyInPandas(lambda u, v: _best_of_cell(u, v) if len(u) and len(v) else pd.DataFrame({"user": [], "item": [], "score": []}),
                           "user int, item int, score float"))
