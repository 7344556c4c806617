"""Places of posts: what an unknown name probably means, and where opinions cluster."""

from __future__ import annotations

from itertools import product
from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.session import cut_lineage

#: Names are indexed by this many of their first characters.
INDEXED_LENGTH = 10
EARTH_RADIUS_KM = 6371.0


def _without_one(text: Column) -> Column:
    """The strings that lack one character of ``text``."""
    return F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def shortened(text: Column, most: int) -> Column:
    """The start of ``text`` as it is and with up to ``most`` characters left out.

    Two strings that ``most`` edits turn into each other have one of these in
    common: drop from both starts what the edits touch or move past the end.
    """
    found = level = F.array(F.substring(text, 1, INDEXED_LENGTH))
    for _ in range(most):
        level = F.array_distinct(F.flatten(F.transform(level, _without_one)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def allowed_edits(piece: Column) -> Column:
    """Two edits from 6 characters on, one from 3 on, none below."""
    return F.when(F.length(piece) >= 6, 2).when(F.length(piece) >= 3, 1).otherwise(0)


def suggest_names(unresolved: DataFrame, names: DataFrame) -> DataFrame:
    """``place_key, suggestion, distance, posts``: the known place each unknown one probably means.

    ``unresolved`` has ``place_key, posts``, ``names`` a ``place_key`` for each
    known place. A place is compared as a whole and by the parts between its
    commas; the fewest edits win, then the whole before its parts and these from
    left to right, then the smallest name. Names meet the distinct pieces only
    through a shared shortened form, so no piece is compared with all names.
    """
    unresolved = cut_lineage(unresolved)
    parts = F.transform(F.split("place_key", ",", -1), lambda part: F.trim(part))
    pieces = (unresolved.select("place_key", "posts", F.posexplode(F.concat(
        F.array("place_key"), F.when(F.col("place_key").contains(","), parts).otherwise(F.array().cast("array<string>"))))
        .alias("turn", "piece")).where(F.col("piece") != ""))
    piece, name = F.col("piece"), F.col("name")
    forms = (F.when(F.length(piece) >= 6, shortened(piece, 2)).when(F.length(piece) >= 3, shortened(piece, 1))
             .otherwise(shortened(piece, 0)))
    known = names.select(F.col("place_key").alias("name")).distinct().select("name", F.explode(shortened(name, 2)).alias("form"))
    distance = F.levenshtein(piece, name, 2)
    fitting = (pieces.select("piece").distinct().select("piece", F.explode(forms).alias("form")).join(known, "form")
               .where(F.abs(F.length(piece) - F.length(name)) <= allowed_edits(piece))
               .select("piece", "name", distance.alias("distance"))
               .where(F.col("distance").between(0, allowed_edits(piece)))
               .groupBy("piece").agg(F.min(F.struct("distance", "name")).alias("best")))
    return (pieces.join(fitting, "piece").groupBy("place_key")
            .agg(F.min(F.struct("best.distance", "turn", "best.name")).alias("best"), F.first("posts").alias("posts"))
            .select("place_key", F.col("best.name").alias("suggestion"), F.col("best.distance").cast("bigint").alias("distance"),
                    "posts"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance of two points in degrees."""
    across = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
              + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def hot_spots(docs: DataFrame, radius_km: float = 1000.0) -> DataFrame:
    """``lat, lon, posts, negative, score`` of the surroundings of every point with a document.

    ``docs`` has ``location`` (longitude first) and ``sentiment``. ``score`` says
    by how many standard deviations the negative documents within ``radius_km``
    exceed their share in all documents; it is null if that share is 0 or 1.

    Documents are counted by point first. The points lie on a unit sphere that
    is cut into cubes as wide as the radius, so a point's neighbours are in its
    cube or the 26 around it, also across the poles and the date line.
    """
    points = cut_lineage(docs.groupBy(F.col("location")[1].alias("lat"), F.col("location")[0].alias("lon"))
                         .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sentiment") == "negative", 1)).alias("bad")))
    posts, negative = points.agg(F.sum("n"), F.sum("bad")).first()
    share = (negative or 0) / max(posts or 0, 1)
    width = max(2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2), 1e-9) * (1 + 1e-9)
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(c / width) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    steps = F.array(*[F.struct(*[F.lit(s).alias(c) for s, c in zip(step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
    around = (points.select("lat", "lon", F.explode(steps).alias("step"), *[c.alias(f"own_{a}") for c, a in zip(cube, "xyz")])
              .select("lat", "lon", *[(F.col(f"own_{a}") + F.col(f"step.{a}")).alias(a) for a in "xyz"]))
    others = points.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "n", "bad",
                           *[c.alias(a) for c, a in zip(cube, "xyz")])
    near = (around.join(others, ["x", "y", "z"])
            .where(distance_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= radius_km)
            .groupBy("lat", "lon").agg(F.sum("n").alias("posts"), F.sum("bad").alias("negative")))
    score = (F.col("negative") - F.col("posts") * share) / F.sqrt(F.col("posts") * (share * (1 - share)))
    return near.withColumn("score", F.round(score, 6) if 0 < share < 1 else F.lit(None).cast("double"))
