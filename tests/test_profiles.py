"""Test approximate metrics against exact values, and models against holdout data and baselines."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from metatrail.operators import prediction
from metatrail.plans import folders_sql, profiles
from metatrail.sources.output import read_table
from metatrail.sources.schemas import ATTRIBUTES, CATALOG, DIRECTORIES, TRANSFORMATIONS
from tests.support import (
    assert_rows,
    build_attribute_rows,
    create_df,
    read_published_report,
    run_sql,
    write_source,
)


@pytest.fixture(params=["large_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    _, exact = run_sql(
        source,
        """
        SELECT code, count(*), count(*) - count(value_str),
               count(DISTINCT value_str), count(DISTINCT id_transformation)
        FROM r_step_attribute GROUP BY code
        """,
    )
    estimated = profiles.approx_attribute_profile(spark, source).collect()
    profile = {code: metrics for code, *metrics in estimated}
    assert profile == {
        code: [
            rows,
            nulls,
            pytest.approx(values, rel=0.05),
            pytest.approx(transformations, rel=0.05),
        ]
        for code, rows, nulls, values, transformations in exact
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, source):
    sql = """
        SELECT code, list(len(value_str)) FROM r_step_attribute
        WHERE value_str IS NOT NULL GROUP BY code
    """
    exact = dict(run_sql(source, sql)[1])
    for row in profiles.approx_value_lengths(spark, source).collect():
        lengths = sorted(exact.pop(row.code))
        assert (row.value_count, row.max_length) == (len(lengths), lengths[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.005) * len(lengths)), 1)
            assert (
                estimate
                in lengths[min_rank - 1 : math.ceil((quantile + 0.005) * len(lengths))]
            )
    assert not exact


def _baseline_accuracy(train_rows, holdout_rows):
    """Return holdout accuracy of the majority label per feature, given (feature, label) pairs."""
    counts_by_feature = defaultdict(Counter)
    for feature, label in train_rows:
        counts_by_feature[feature][label] += 1
    label_counts = Counter(label for _, label in train_rows)
    return np.mean(
        [
            (counts_by_feature[x] or label_counts).most_common(1)[0][0] == label
            for x, label in holdout_rows
        ]
    )


def test_type_prediction_meets_name_suffix_baseline(spark, large_source, tmp_path):
    sql = """
        SELECT upper(string_split(column_name, '_')[-1]), data_type FROM catalog_columns
        WHERE data_type NOTNULL AND len(table_name) % 5 {} 0
    """
    train_rows, holdout_rows = (
        run_sql(large_source, sql.format(op))[1] for op in ("<>", "=")
    )
    rows = profiles.column_type_prediction(
        spark, large_source, output=tmp_path
    ).collect()
    accuracy = np.mean(
        [row.data_type == row.predicted_type for row in rows if row.data_type]
    )
    assert accuracy >= _baseline_accuracy(train_rows, holdout_rows) - 0.01
    type_by_name = {row.column_name: row.predicted_type for row in rows}
    assert all(row.predicted_type == type_by_name[row.column_name] for row in rows)
    assert read_published_report(spark, tmp_path / "predictions") == {
        "labelled_rows": len(holdout_rows),
        "accuracy": pytest.approx(accuracy),
    }


def test_type_prediction_does_not_train_on_holdout_tables(spark):
    holdout_rows = [("s", "fives", "a_id", 1, "secret"), ("s", "t", "new", 2, None)]
    train_rows = [
        ("s", "t", "b_ID", 1, "uuid"),
        *(("s", "t", name, 1, "text") for name in "xy"),
    ]
    for rows, expected in [
        (holdout_rows + train_rows, ["uuid", "text"]),
        (holdout_rows, [None, None]),
    ]:
        predictions_df = prediction.predict_column_types(
            create_df(spark, CATALOG, rows)
        )
        column_types_df = predictions_df.select("column_name", "predicted_type")
        assert_rows(column_types_df, zip(["a_id", "new"], expected))


def test_folder_prediction_beats_connection_baseline(spark, large_source, tmp_path):
    _, labelled_rows = run_sql(
        large_source,
        f"""
        SELECT id_transformation, min(value_str) FILTER (code = 'connection'), top.id_directory
        FROM r_transformation
        LEFT JOIN ({folders_sql.DIRECTORY_FULL_PATH}) USING (id_directory)
        LEFT JOIN r_step_attribute USING (id_transformation)
        LEFT JOIN r_directory top ON top.id_directory = top_directory AND id_directory_parent = 0
        GROUP BY ALL
        """,
    )
    expected = {
        trans_id: top_dir
        for trans_id, _, top_dir in labelled_rows
        if top_dir is None or trans_id % 5 == 0
    }
    train_rows = [row[1:] for row in labelled_rows if row[0] not in expected]
    holdout_rows = [row[1:] for row in labelled_rows if expected.get(row[0])]
    rows = profiles.top_folder_suggestion(
        spark, large_source, output=tmp_path
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert {row.predicted_directory for row in rows} <= {
        label for _, label in train_rows
    }
    accuracy = np.mean(
        [top_dir == predicted for _, top_dir, predicted in rows if top_dir]
    )
    assert accuracy > _baseline_accuracy(train_rows, holdout_rows)
    assert read_published_report(spark, tmp_path / "predictions")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_folder_prediction_does_not_train_on_holdout_transformations(spark):
    transformation_rows = [
        (1, 1, "load a"),
        (2, 1, None),
        (3, 2, "copy"),
        (-5, 3, "copy"),
        (6, None, None),
    ]
    predictions_df = prediction.predict_top_folders(
        create_df(spark, TRANSFORMATIONS, transformation_rows),
        create_df(spark, DIRECTORIES, [(1, 0), (2, 0), (3, 0)]),
        create_df(
            spark,
            ATTRIBUTES,
            build_attribute_rows((6, "connection"), (None, "connection", "x")),
        ),
    )
    assert_rows(predictions_df, [(-5, 3, 2), (6, None, 1)])


def _check_clusters(spark, source, output):
    """Check cluster sizes, centroids and distances.

    Return the feature vectors, their attribute codes, and the distances from each vector to its
    assigned centroid and to all centroids.
    """
    _, code_counts = run_sql(
        source,
        """
        SELECT id_transformation, code, count(DISTINCT id_step_attribute) FROM r_step_attribute
        WHERE id_transformation NOTNULL AND code NOTNULL GROUP BY ALL
        """,
    )
    rows = sorted(
        profiles.transformation_clusters(spark, source, output=output).collect()
    )
    trans_ids, codes = (
        sorted({entry[index] for entry in code_counts}) for index in (0, 1)
    )
    count_by_pair = {(trans_id, code): count for trans_id, code, count in code_counts}
    counts = np.array(
        [
            [count_by_pair.get((trans_id, code), 0) for code in codes]
            for trans_id in trans_ids
        ]
    )
    assert [row[:2] for row in rows] == list(zip(trans_ids, counts.sum(axis=1)))

    features = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array([features[cluster_ids == i].mean(axis=0) for i in range(8)])
    for centroid in read_table(spark, output / "centres").collect():
        mean = centroids[centroid.cluster_id, codes.index(centroid.code)]
        assert centroid.mean_share == pytest.approx(mean)
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-6)
    return features, codes, assigned_distances, distances


def test_clusters_converge_and_beat_single_feature_splits(spark, source, tmp_path):
    features, codes, assigned_distances, distances = _check_clusters(
        spark, source, tmp_path
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    for code_index in range(len(codes)):
        groups = [
            features[(features[:, code_index] > 0) == has_code]
            for has_code in (True, False)
        ]
        baseline_sse = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )
        assert (assigned_distances**2).sum() <= baseline_sse


def test_clustering_separates_rare_codes_with_over_1000_features(spark, tmp_path):
    common_rows = [(0, f"code{number}") for number in range(1100) for _ in range(12)]
    rare_rows = [(1 + i, f"rare{i % 7}") for i in range(70)]
    source = write_source(
        tmp_path / "in", r_step_attribute=build_attribute_rows(*common_rows, *rare_rows)
    )
    _, codes, assigned_distances, distances = _check_clusters(spark, source, tmp_path)
    assert len(codes) == 1107
    assert assigned_distances == pytest.approx(
        distances.min(axis=1)
    ) and assigned_distances == pytest.approx(0)


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    rows = build_attribute_rows(
        (1, "a", ""), (2, "a", ""), (2, "a", ""), (3, "b", ""), (4, None, "")
    )
    result_df = profiles.transformation_clusters(
        spark, write_source(tmp_path, r_step_attribute=rows)
    )
    first, second, third = sorted(result_df.collect())
    assert first.cluster_id == second.cluster_id != third.cluster_id


@pytest.mark.parametrize(
    "job",
    [
        profiles.approx_attribute_profile,
        profiles.approx_value_lengths,
        profiles.column_type_prediction,
        profiles.top_folder_suggestion,
        profiles.transformation_clusters,
    ],
)
def test_empty_tables(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
