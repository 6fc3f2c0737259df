"""Tests that validate the zone analyses against dense NumPy reference implementations."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from meterlake.sources.extract import Extract
from meterlake.zones import communities, profiles, queries, rank, travel
from tests.support import assert_same_rows, column, run_sql, make_silver_trips, trip


@pytest.fixture(params=["odd_extract", "small_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def make_route_trips_df(spark, routes):
    return make_silver_trips(
        spark, [trip(pu_location_id=a, do_location_id=b) for a, b in routes]
    )


def build_flow_matrix(extract, where="true"):
    sql = f"SELECT pu_location_id AS a, do_location_id AS b FROM valid_trips WHERE a + 0.0 + b IS NOT NULL AND {where}"
    routes = run_sql(extract, sql).to_pandas()
    zones = sorted({*routes.a, *routes.b})
    return pd.crosstab(routes.a, routes.b).reindex(
        index=zones, columns=zones, fill_value=0
    )


def compute_exact_pagerank(flows):
    out_degree = flows.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, flows / np.maximum(out_degree, 1), 1 / len(flows)
    )
    return np.linalg.solve(
        np.eye(len(flows)) - 0.85 * transitions.T,
        np.full(len(flows), 0.15 / len(flows)),
    )


def test_pagerank_matches_exact_solution(spark, extract):
    flows = build_flow_matrix(extract)
    ranks = queries.zone_flow_rank(spark, extract).toPandas().sort_values("location_id")
    assert ranks.location_id.tolist() == flows.index.tolist()
    assert ranks.departures.tolist() == flows.sum(axis=1).tolist()
    assert ranks.arrivals.tolist() == flows.sum(axis=0).tolist()
    np.testing.assert_allclose(
        ranks.score, compute_exact_pagerank(flows.to_numpy()), rtol=1e-7
    )


def test_pagerank_converges_with_cycle_and_dangling_node(spark):
    routes = [(0, 1), (1, 0), (2, 0), (2, 3), (4, 4)]
    flows = np.zeros((5, 5))
    flows[tuple(zip(*routes))] = 1
    scores = [
        row.score
        for row in sorted(rank.flow_ranks(make_route_trips_df(spark, routes)).collect())
    ]
    np.testing.assert_allclose(scores, compute_exact_pagerank(flows), rtol=1e-7)


def test_shortest_travel_times_match_floyd_warshall(spark, extract):
    sql = """
        SELECT pu_location_id AS a, do_location_id AS b,
            list(trip_seconds ORDER BY trip_seconds)[(count(*) + 1) // 2] AS seconds
        FROM valid_trips WHERE a != b AND trip_seconds BETWEEN 60 AND 21600 GROUP BY ALL
    """
    edges = {
        (edge["a"], edge["b"]): edge["seconds"]
        for edge in run_sql(extract, sql).to_pylist()
    }
    zones = sorted({zone for route in edges for zone in route})
    distances = np.array([[edges.get((a, b), np.inf) for b in zones] for a in zones])
    for via in range(len(zones)):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])

    reachable = [
        (zones[i], zones[j], distances[i, j])
        for i, j in np.argwhere(distances < np.inf)
        if i != j
    ]
    expected = [(a, b, seconds, edges.get((a, b))) for a, b, seconds in reachable]
    assert sorted(queries.zone_travel_times(spark, extract).collect()) == expected


def test_shortest_path_prefers_faster_multi_hop_route_over_direct_edge(spark):
    hop_trips = [
        trip(minutes=1, pu_location_id=zone, do_location_id=zone + 1)
        for zone in range(12)
    ]
    direct_trips = [
        trip(minutes=minutes, pu_location_id=0, do_location_id=12)
        for minutes in (0.5, 20, 30, 400)
    ]
    times = travel.quickest_times(
        make_silver_trips(spark, hop_trips + direct_trips)
    ).collect()
    edges = {(0, 12): 1200, **{(zone, zone + 1): 60 for zone in range(12)}}
    assert sorted(times) == [
        (a, b, 60 * (b - a), edges.get((a, b)))
        for a in range(13)
        for b in range(a + 1, 13)
    ]


def test_no_node_move_or_community_merge_improves_modularity(
    spark, extract, small_extract
):
    flows = build_flow_matrix(extract, "a != b")
    weights = (flows + flows.T).to_numpy()
    assignments = (
        queries.zone_communities(spark, extract).toPandas().sort_values("location_id")
    )
    assert assignments.trip_ends.tolist() == weights.sum(axis=1).tolist()
    assert assignments.community_id.equals(
        assignments.groupby("community_id").location_id.transform("min")
    )

    normalized_weights = weights / weights.sum()
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=1), normalized_weights.sum(axis=1)
    )
    membership = (
        pd.get_dummies(assignments.community_id).assign(new=False).to_numpy(float)
    )
    node_gains = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    community_modularity = membership.T @ modularity_matrix @ membership
    assert (
        2 * (node_gains.max(axis=1) - (node_gains * membership).sum(axis=1)).max()
        <= 0.001
    )
    assert 2 * np.triu(community_modularity, 1).max() <= 0.001
    assert extract != small_extract or np.trace(community_modularity) >= 0.25


def test_communities_match_ring_of_cliques_regardless_of_row_order(spark):
    clique_edges = [
        (base + a, base + b) for base in (0, 10, 20) for a in range(4) for b in range(a)
    ]
    routes = [*clique_edges, (3, 10), (13, 20), (23, 0), (50, 51), (60, 60)]
    areas_df = communities.service_areas(make_route_trips_df(spark, routes))
    assert all(
        row.community_id == row.location_id // 10 * 10 for row in areas_df.collect()
    )
    assert_same_rows(
        areas_df,
        communities.service_areas(
            make_route_trips_df(spark, routes[::-1]).repartition(3)
        ),
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, extract):
    sql = "SELECT pu_location_id AS zone, hour(pickup) AS hour FROM valid_trips WHERE zone IS NOT NULL"
    pickups = run_sql(extract, sql).to_pandas()
    counts = pd.crosstab(pickups.zone, pickups.hour).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    shares = counts.div(counts.sum(axis=1), axis=0)
    clusters_df = queries.cluster_zone_profiles(spark, extract)
    zones = clusters_df.toPandas().set_index("pu_location_id").sort_index()
    assert zones.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.peak_hour.tolist() == counts.idxmax(axis=1).tolist()

    centroids = shares.groupby(zones.cluster_id).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == [
        min(members) for members in zones.groupby("cluster_id").groups.values()
    ]
    assert len(centroids) == 4
    assert (
        centroids.index[distances.argmin(axis=1)].tolist() == zones.cluster_id.tolist()
    )
    np.testing.assert_allclose(zones.centre_distance, distances.min(axis=1), atol=1e-12)
    assert_same_rows(
        clusters_df,
        profiles.rhythm_clusters(Extract(spark, extract).trips().repartition(5)),
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    hours = {1: [8, 8, 9], 2: [8, 8, 9] * 2, 3: [20] * 3, 4: [5]}
    trips = [
        trip(datetime(2025, 3, 3, hour), pu_location_id=zone)
        for zone in hours
        for hour in hours[zone]
    ]
    assert column(
        profiles.rhythm_clusters(make_silver_trips(spark, trips), min_trips=3),
        "cluster_id",
    ) == [1, 1, 3]
