"""K-means clustering of subscribers into four weekday recharge patterns.

Clusters are initialized by each subscriber's busiest weekday, which Spark ML's KMeans does not support. This makes
the result independent of partitioning and never worse than the initial grouping, and keeps the meaning of each
cluster ID roughly stable from week to week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from airtally.operators.events import HAS_MSISDN
from airtally.operators.weeks import filter_lookback
from airtally.runtime import materialize
from airtally.scopes import NUMBER_COLUMN
from airtally.sources.catalog import WEEKDAY_SUFFIXES
from airtally.sources.spec import TableSpec
from airtally.sources.warehouse import Warehouse

type Centres = dict[int, list[float]]

SHARE_COLUMNS = [f"share_{day}" for day in WEEKDAY_SUFFIXES]
HABITS_TABLE = TableSpec(
    "weekday_habits",
    f"domingo DATE, cluster INT, {', '.join(f'{share} DOUBLE' for share in SHARE_COLUMNS)}",
    ("domingo",),
)

# Initial cluster by busiest weekday, Monday to Sunday. The clusters are early week, midweek, Friday and weekend.
_INITIAL_CLUSTER_BY_WEEKDAY = (0, 0, 1, 1, 2, 3, 3)
# Convergence threshold: the maximum share of subscribers closer to another centroid by more than MIN_DISTANCE_GAIN.
SETTLED_SHARE = 0.005
MIN_DISTANCE_GAIN = 0.001
MAX_PASSES = 100
_DISTANCE_EPSILON = 1e-18


def build_weekday_profiles(stage_df: DataFrame, cutoff: date) -> DataFrame:
    """Build each subscriber's `profile`: the share of recharges per weekday in the twelve weeks up to `cutoff`."""
    shares = ", ".join(
        f"sum(if(dia = {weekday}, cantidad, 0)) / sum(cantidad)"
        for weekday in range(1, 8)
    )
    return (
        filter_lookback(stage_df, cutoff)
        .filter(f"{HAS_MSISDN} AND dia BETWEEN 1 AND 7 AND cantidad > 0")
        .groupBy(NUMBER_COLUMN)
        .agg(expr(f"array({shares}) AS profile"))
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Run k-means and add each profile's `cluster` and its squared `distance` to that cluster's centroid.

    Each iteration computes both the new centroids and the share of reassigned profiles in a single pass.

    Raises:
        RuntimeError: If the clusters have not converged after `MAX_PASSES` iterations.
    """
    busiest_day = "int(array_position(profile, array_max(profile)))"
    assigned_df = profiles.selectExpr(
        "*", f"element_at(array{_INITIAL_CLUSTER_BY_WEEKDAY}, {busiest_day}) AS cluster"
    )
    centroids, _ = _update_centroids(assigned_df.withColumn("gain", lit(0)))
    if not centroids:
        return _with_distance(assigned_df, centroids)
    for _ in range(MAX_PASSES):
        distances_df = _with_distance(assigned_df, centroids)
        candidates = centroids | _reseed_empty_cluster(distances_df, centroids)
        reassigned_df = distances_df.withColumn(
            "nearest", _nearest_centroid(candidates)
        ).selectExpr(
            "profile", "nearest.cluster", "distance - nearest.distance AS gain"
        )
        next_centroids, reassigned_share = _update_centroids(reassigned_df)
        if reassigned_share <= SETTLED_SHARE and candidates == centroids:
            return distances_df
        assigned_df = profiles.withColumn(
            "cluster", _nearest_centroid(candidates)["cluster"]
        )
        centroids = next_centroids
    raise RuntimeError(f"the clusters have not settled after {MAX_PASSES} passes")


def cluster_weekday_habits(
    stage_df: DataFrame, target: Warehouse, cutoff: date
) -> DataFrame:
    """Cluster the subscribers, write the centroids for `cutoff`, and return the cluster assignments."""
    clustered_df = cluster_profiles(
        materialize(build_weekday_profiles(stage_df, cutoff))
    )
    target.table(HABITS_TABLE).replace_slice(
        clustered_df.groupBy("cluster").agg(*_mean_shares()), cutoff
    )
    return clustered_df.drop("profile")


def _mean_shares() -> list[Column]:
    return [
        expr(f"avg(profile[{day}]) AS {share}")
        for day, share in enumerate(SHARE_COLUMNS)
    ]


def _update_centroids(assigned_df: DataFrame) -> tuple[Centres, float]:
    """Return the centroids and the share of profiles whose reassignment `gain` exceeds `MIN_DISTANCE_GAIN`."""
    count_exprs = [
        expr("count(*) AS numbers"),
        expr(f"count_if(gain > {MIN_DISTANCE_GAIN}) AS movers"),
    ]
    cluster_stats = (
        assigned_df.groupBy("cluster").agg(*_mean_shares(), *count_exprs).collect()
    )
    centroids = {
        row.cluster: [row[share] for share in SHARE_COLUMNS] for row in cluster_stats
    }
    return centroids, sum(row.movers for row in cluster_stats) / max(
        sum(row.numbers for row in cluster_stats), 1
    )


def _reseed_empty_cluster(distances_df: DataFrame, centroids: Centres) -> Centres:
    """Reseed one empty cluster with the profile farthest from its centroid, unless all profiles equal their centroid."""
    empty_clusters = set(_INITIAL_CLUSTER_BY_WEEKDAY) - set(centroids)
    if not empty_clusters:
        return {}
    farthest = distances_df.selectExpr("max(struct(distance, profile))").first()[0]
    return (
        {min(empty_clusters): farthest.profile}
        if farthest.distance > _DISTANCE_EPSILON
        else {}
    )


def _centroid_map_sql(centroids: Centres) -> str:
    entries = [
        f"{cluster}, array({', '.join(f'{mean!r}D' for mean in centroid)})"
        for cluster, centroid in centroids.items()
    ]
    return f"CAST(map({', '.join(entries)}) AS MAP<INT, ARRAY<DOUBLE>>)"


def _squared_distance_sql(centre: str) -> str:
    return f"aggregate(zip_with(profile, {centre}, (share, mean) -> share - mean), 0D, (sum, gap) -> sum + gap * gap)"


def _with_distance(assigned_df: DataFrame, centroids: Centres) -> DataFrame:
    return assigned_df.withColumn(
        "distance",
        expr(_squared_distance_sql(f"{_centroid_map_sql(centroids)}[cluster]")),
    )


def _nearest_centroid(centroids: Centres) -> Column:
    candidate_sql = f"struct({_squared_distance_sql('centre.value')} AS distance, centre.key AS cluster)"
    return expr(
        f"array_min(transform(map_entries({_centroid_map_sql(centroids)}), centre -> {candidate_sql}))"
    )
