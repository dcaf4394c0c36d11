import pandas as pd
import pytest

from curbcast.plans.communities import duckdb_sql, queries
from curbcast.plans.communities.clustering import (
    ClusteringCandidate,
    select_best_candidate,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_request,
    run_sql,
    to_pandas,
    write_table,
)


def pivot_features(features: pd.DataFrame) -> pd.DataFrame:
    return features.pivot(index="comm_code", columns="feature", values="z_value")


def index_by_comm_code(df) -> pd.DataFrame:
    return to_pandas(df).set_index("comm_code").sort_index()


def assert_near_optimal_kmeans(points: pd.DataFrame, labels: pd.Series, k: int) -> None:
    assert labels.index.equals(points.index)
    assert set(labels) == set(range(1, k + 1))
    assert brute_force.within_ss(
        points, labels
    ) <= 1.001 * brute_force.best_kmeans_cost(points, k)


@pytest.fixture(scope="module")
def points(data_dir):
    return pivot_features(to_pandas(run_sql(duckdb_sql.FEATURE_MATRIX, data_dir)))


@pytest.fixture(scope="module")
def candidates(spark, data_dir):
    return queries.community_k_selection(spark, data_dir).orderBy("k").collect()


@pytest.fixture(scope="module")
def chosen(candidates):
    (selected,) = (candidate for candidate in candidates if candidate.selected)
    assert selected == max(
        candidates,
        key=lambda candidate: (candidate.smallest_cluster >= 8, candidate.silhouette),
    )
    return selected


def test_kmeans_sweep_is_near_optimal_and_matches_k_selection(
    spark, data_dir, points, candidates
):
    sweep = index_by_comm_code(queries.community_kmeans_sweep(spark, data_dir))
    assert [candidate.k for candidate in candidates] == list(range(2, 9))
    for candidate in candidates:
        rows = sweep[sweep.k == candidate.k]
        assert_near_optimal_kmeans(points, rows.cluster, candidate.k)
        silhouette = brute_force.silhouettes(points, rows.cluster).mean()
        expected = (
            len(points),
            rows.squared_distance.sum(),
            rows.cluster.value_counts().min(),
            silhouette,
        )
        assert candidate[1:-1] == pytest.approx(expected)


def test_select_best_candidate():
    def select_k(*candidates):
        return select_best_candidate(
            [
                ClusteringCandidate(k, 99, 0.0, size, score)
                for k, size, score in candidates
            ]
        ).k

    assert select_k((2, 7, 0.9), (3, 8, 0.2), (4, 20, 0.1)) == 3
    assert select_k((2, 7, 0.1), (3, 1, 0.2)) == 3
    assert select_k((5, 10, 0.2), (2, 9, 0.2), (4, 10, 0.2)) == 4


def test_hierarchical_agreement(spark, data_dir, points, chosen):
    rows = index_by_comm_code(queries.community_hierarchical_agreement(spark, data_dir))
    assert brute_force.within_ss(points, rows.cluster) == pytest.approx(
        chosen.within_ss
    )
    assert set(rows.hierarchical_cluster) == set(range(1, chosen.k + 1))
    assert brute_force.within_ss(
        points, rows.hierarchical_cluster
    ) <= 1.1 * brute_force.ward_cost(points, chosen.k)
    expected = brute_force.adjusted_rand_index(rows.cluster, rows.hierarchical_cluster)
    assert rows.ward_ari.unique() == pytest.approx([expected])


def test_composition_agreement(spark, data_dir, points, chosen):
    rows = index_by_comm_code(
        queries.community_composition_sensitivity(spark, data_dir)
    )
    assert_near_optimal_kmeans(
        points.filter(like="_share__"), rows.composition_cluster, chosen.k
    )
    expected = brute_force.adjusted_rand_index(rows.cluster, rows.composition_cluster)
    assert rows.composition_ari.unique() == pytest.approx([expected])


def test_temporal_agreement(spark, data_dir, chosen):
    rows = index_by_comm_code(queries.community_temporal_stability(spark, data_dir))
    for name, features in to_pandas(
        run_sql(duckdb_sql.WINDOW_FEATURES, data_dir)
    ).groupby("window_name"):
        assert_near_optimal_kmeans(
            pivot_features(features), rows[f"{name}_cluster"], chosen.k
        )
    expected = brute_force.adjusted_rand_index(rows.early_cluster, rows.late_cluster)
    assert rows.temporal_ari.unique() == pytest.approx([expected])


@pytest.mark.parametrize("data_dir", ["town_dir"], indirect=True)
def test_clustering_study_metrics_match_returned_labels(
    spark, data_dir, points, used_output_dir
):
    rows = index_by_comm_code(
        queries.community_clustering_study(spark, data_dir, used_output_dir)
    )
    k = rows.selected_k.unique().item()
    assert_near_optimal_kmeans(points, rows.cluster, k)
    assert rows.cluster_size.equals(rows.groupby("cluster").cluster.transform("size"))
    assert rows.silhouette.unique() == pytest.approx(
        [brute_force.silhouettes(points, rows.cluster).mean()]
    )
    # The town dataset's clusters are well separated, so hierarchical clustering recovers them too.
    assert rows.ward_ari.unique() == pytest.approx([1])


def test_approx_segment_silhouette_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
    SELECT label_a, count(*) AS members, avg(silhouette) AS silhouette, max(mean_silhouette) AS mean_silhouette
    FROM ({duckdb_sql.SILHOUETTES}) GROUP BY label_a
    """
    assert_same_rows(
        queries.approx_segment_silhouette(spark, data_dir),
        run_sql(exact_sql, data_dir),
        tolerance=0.01,
    )


def make_yearly_requests(comm_code: str, counts: list[int], **fields) -> list[dict]:
    rows = (
        make_request(year, f"{year}-06-01", comm_code=comm_code, **fields)
        for year in range(2021, 2026)
    )
    return [row for row, count in zip(rows, counts, strict=True) for _ in range(count)]


def test_eligibility_boundaries_pooled_names_and_too_few_points_to_cluster(
    spark, tmp_path
):
    rows = [
        *make_yearly_requests(
            "01",
            [100, 0, 100, 100, 0],
            comm_name="Alpha",
            service_name="Other services",
        ),
        *make_yearly_requests(
            "01", [0, 0, 0, 50, 150], comm_name="beta", service_name=None
        ),
        *make_yearly_requests(
            "1", [150, 150, 100, 100, 0], comm_name=None, service_name="a__b"
        ),
        *make_yearly_requests(
            "too_few_requests", [100, 100, 100, 100, 99], service_name="Theirs alone"
        ),
        *make_yearly_requests(
            "too_few_years", [0, 0, 900, 0, 0], agency_responsible=None
        ),
    ]
    write_table(
        tmp_path,
        "communities",
        [{"comm_code": code, "label_a": 4} for code in ("01", "1", "unknown")],
    )
    data_dir = write_table(tmp_path, "service_requests", rows)
    volumes = queries.community_eligibility(spark, data_dir)
    assert dict(
        volumes.where("eligible").select("comm_code", "comm_name").collect()
    ) == {"01": "beta", "1": "1"}
    assert_same_rows(volumes, run_sql(duckdb_sql.COMMUNITY_VOLUMES, data_dir))
    assert_same_rows(
        queries.community_request_mix(spark, data_dir),
        run_sql(duckdb_sql.REQUEST_MIX, data_dir),
    )
    assert_same_rows(
        queries.segment_profiles(spark, data_dir),
        run_sql(duckdb_sql.SEGMENT_DESCRIPTIONS, data_dir),
    )
    assert pivot_features(
        to_pandas(queries.community_feature_matrix(spark, data_dir))
    ).annual_cv.tolist() == [0, 0]
    assert queries.community_kmeans_sweep(spark, data_dir).isEmpty()


def test_results_are_empty_without_eligible_communities(spark, tmp_path):
    write_table(tmp_path, "communities", [{"comm_code": "01", "label_a": 1}])
    data_dir = write_table(
        tmp_path, "service_requests", [make_request(1, "2022-01-01")]
    )
    for job in (
        queries.community_clustering_study,
        queries.segment_silhouette,
        queries.approx_segment_silhouette,
    ):
        assert job(spark, data_dir).isEmpty()
