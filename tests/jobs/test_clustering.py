from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd

from flockwise.jobs import assigning, clustering, preparing, scoring
from tests.support import brute_force
from tests.support.checks import (
    XY,
    assert_close,
    assert_labels_fit,
    assert_rows,
    assert_same_points,
    assert_converged,
    n_locations,
    xy,
)


def load_people_as_points(tables, x: str, y: str) -> pd.DataFrame:
    return tables.usable("people", [x, y]).rename(
        columns={"person_id": "pk_col", x: "x_val", y: "y_val"}
    )


def load_people_with_traits(tables) -> tuple[pd.DataFrame, np.ndarray]:
    people = tables.read("people")
    people = people.loc[
        [
            v is not None and len(v) == 8 and np.isfinite(v).all()
            for v in people["traits"]
        ]
    ]
    return people, np.array(people["traits"].tolist(), dtype=float).reshape(-1, 8)


def test_generate_point_table(tables):
    result = tables.run(preparing.generate_point_table, "id")
    boxes = tables.usable("boxes", ["n_rows", "x_min", "x_width", "y_min", "y_width"])
    boxes = boxes.query("n_rows >= 1 and x_width >= 0 and y_width >= 0").set_index(
        "box_id"
    )
    assert result["id"].tolist() == list(range(1, len(result) + 1))
    assert (
        result["box_id"].tolist()
        == boxes.index.repeat(boxes["n_rows"].astype(int)).tolist()
    )
    for box_id, points in result.groupby("box_id"):
        corner, widths = (
            boxes.loc[box_id, [f"x_{suffix}", f"y_{suffix}"]].to_numpy()
            for suffix in ("min", "width")
        )
        assert ((xy(points) >= corner) & (xy(points) <= corner + widths)).all()
        if widths.all():
            quadrant_counts = np.bincount(
                (xy(points) >= corner + widths / 2) @ [1, 2], minlength=4
            )
            assert np.abs(quadrant_counts - len(points) / 4).max() <= 3 * math.sqrt(
                len(points)
            )


def test_random_partition(tables):
    result = tables.run(assigning.random_partition, "pk_col")
    assert_same_points(result, tables.points())
    labels = result["clust_id"].to_numpy()
    n = len(result)
    counts = [(labels == label).sum() for label in (1, 2, 3)]
    assert sum(counts) == n
    assert all(
        abs(count - n / 3) <= 3 * math.sqrt(n)
        for count in (*counts, (labels[1:] == labels[:-1]).sum())
    )


def test_cluster_table(tables):
    result = tables.run(clustering.cluster_table, "pk_col")
    assert_same_points(result, tables.points())
    assert_converged(xy(result), result["clust_id"], 3)


def test_cluster_and_score(tables):
    result = tables.run(clustering.cluster_and_score, "pk_col")
    assert_same_points(result, load_people_as_points(tables, "age", "height_cm"))
    assert_converged(xy(result), result["clust_id"], 3)
    assert (result["k"] == result["clust_id"].nunique()).all()
    assert_close(
        result["silhouette"],
        brute_force.compute_mean_silhouette(xy(result), result["clust_id"]),
    )


def test_demo_install_and_run(tables):
    result = tables.run(clustering.demo_install_and_run, "pk_col")
    scale = math.ceil(len(tables.read("labelled_points")) / 180)
    assert result["pk_col"].tolist() == list(range(1, 180 * scale + 1))
    corners = [(0, 0, 30, 30), (80, 0, 100, 30), (40, 75, 60, 95), (0, 0, 100, 100)]
    boxes = np.repeat(corners, np.array([75, 75, 20, 10]) * scale, axis=0)
    assert ((xy(result) >= boxes[:, :2]) & (xy(result) <= boxes[:, 2:])).all()
    assert_converged(xy(result), result["clust_id"], 3)
    assert_close(
        result["silhouette"],
        brute_force.compute_mean_silhouette(xy(result), result["clust_id"]),
    )


def test_cluster_table_resume(tables):
    result, (ids, centres) = tables.run(
        clustering.cluster_table_resume, "pk_col"
    ), tables.centres("rough")
    assert_same_points(result, tables.points())
    fit = brute_force.run_lloyd(xy(result), centres)
    assert result["clust_id"].tolist() == ids[fit.labels].tolist()
    assert (result["n_steps"] == len(fit.trace)).all()


def test_customer_segments(tables):
    result = tables.run(clustering.customer_segments, "c_custkey").rename(
        columns={"c_custkey": "pk_col"}
    )
    spending = (
        tables.usable("orders", ["o_totalprice"])
        .groupby("o_custkey")["o_totalprice"]
        .mean()
        / 5000
    )
    customers = tables.usable("customer", ["c_acctbal"]).rename(
        columns={"c_custkey": "pk_col"}
    )
    expected = customers.assign(
        x_val=customers["c_acctbal"] / 100, y_val=customers["pk_col"].map(spending)
    )
    assert_same_points(result, expected.dropna(subset=XY))
    assert_converged(xy(result), result["clust_id"], 3)
    assert_close(
        result["silhouette"],
        brute_force.compute_mean_silhouette(xy(result), result["clust_id"]),
    )


def test_cluster_keep_columns(tables):
    columns = ["event_id", "user_id", "event_type", "props", *XY]
    result = tables.run(clustering.cluster_keep_columns, *columns)
    events = tables.read("events")
    expected = events.assign(
        x_val=events["ts"].dt.hour,
        y_val=events["value"].where(np.isfinite(events["value"])),
    )
    expected = expected[columns].sort_values(columns).reset_index(drop=True)
    pd.testing.assert_frame_equal(result[columns], expected, check_dtype=False)
    assert result["clust_id"].isna().tolist() == result[XY].isna().any(axis=1).tolist()
    points = result.dropna(subset=XY)
    assert_converged(xy(points), points["clust_id"], 3)


def test_cluster_standardized(tables):
    result = tables.run(clustering.cluster_standardized, "person_id")
    people = load_people_as_points(tables, "height_cm", "daily_steps")
    original = people[XY].astype(float)
    assert result["person_id"].tolist() == people["pk_col"].tolist()
    # Subtract the minimum so that rounding error cannot give a constant column a nonzero variance.
    shifted = original - original.min()
    assert_close(
        xy(result), ((shifted - shifted.mean()) / shifted.std(ddof=0)).fillna(0)
    )
    assert_converged(xy(result), result["clust_id"], 3)
    centres = original.groupby(result["clust_id"]).transform("mean")
    assert_close(result[["centre_height_cm", "centre_daily_steps"]], centres)


def test_kmeans_per_site(tables):
    result = tables.run(clustering.kmeans_per_site, "position_id")
    sightings = tables.sightings()
    pd.testing.assert_frame_equal(
        result[["position_id", "site_id"]], sightings[["position_id", "site_id"]]
    )
    k_by_site = tables.read("sites").query("k >= 1").set_index("site_id")["k"]
    for site, points in sightings.assign(label=result["clust_id"]).groupby("site_id"):
        if site in k_by_site:
            assert_converged(xy(points), points["label"], int(k_by_site[site]))
        else:
            assert points["label"].isna().all()


def test_cluster_hierarchy(tables):
    result = tables.run(clustering.cluster_hierarchy, "pk_col")
    points = tables.points()
    assert result["pk_col"].tolist() == points["pk_col"].tolist()
    paths = pd.Series([f"{node:b}" for node in result["node_no"]], dtype=str)
    assert paths.str.len().le(4).all()
    for path in (f"{node:b}" for node in range(1, 8)):
        in_subtree = paths.str.startswith(path)
        if n_locations(xy(points[in_subtree])) > 1:
            assert_converged(
                xy(points[in_subtree]),
                paths[in_subtree].str[len(path)].astype(int) + 1,
                2,
            )
        else:
            assert (paths[in_subtree] == path).all()


def test_kmeans_many_features(tables):
    result, (people, traits) = tables.run(
        clustering.kmeans_many_features, "person_id"
    ), load_people_with_traits(tables)
    assert result["person_id"].tolist() == people["person_id"].tolist()
    assert_close(result["dist"], assert_labels_fit(traits, result["clust_id"], 6))


def test_learn_cluster_names(tables):
    result, (people, traits) = tables.run(
        clustering.learn_cluster_names, "person_id"
    ), load_people_with_traits(tables)
    assert result["person_id"].tolist() == people["person_id"].tolist()
    assert_labels_fit(traits, result["clust_id"], 8)
    assert result["given_name"].tolist() == [
        (name or "").strip(" ").lower() or None for name in people["known_group"]
    ]
    for _, members in result.groupby("clust_id"):
        votes = Counter(members["given_name"].dropna())
        most_common_name = max(sorted(votes), key=votes.get, default=None)
        assert set(members["learned_name"]) == {most_common_name}
        assert_close(
            members["confidence"],
            votes[most_common_name] / votes.total() if votes else math.nan,
        )


def test_explained_variance(spark, tables):
    labels = clustering.kmeans_many_features(spark, tables.folder).toArrow().to_pandas()
    expected = []
    for name in ("age", "daily_steps", "height_cm", "weight_kg"):
        people = (
            tables.usable("people", [name])
            .astype({name: float})
            .merge(labels, on="person_id")
        )
        if len(people):
            values = people[name]
            cluster_means = people.groupby("clust_id")[name].transform("mean")
            expected.append(
                (
                    name,
                    len(people),
                    (
                        cluster_means.var() / values.var()
                        if values.nunique() > 1
                        else None
                    ),
                )
            )
    assert_rows(tables.run(clustering.explained_variance, "column_name"), expected)


class ResolvedRequest:
    """A request whose table and column names are resolved independently of the code under test."""

    NUMERIC = {
        "id",
        "pk_col",
        "clust_id",
        "person_id",
        "site_id",
        "age",
        "height_cm",
        "weight_kg",
        "daily_steps",
        *XY,
    }
    SOURCES = {"points", "people", "labelled_points"}

    def __init__(self, tables, row) -> None:
        names = (
            row.tbl_name,
            row.pk_col,
            row.x_val_col,
            row.y_val_col,
            row.clust_col,
            row.new_tbl_name,
        )
        source, pk, x, y, self.label, self.result = (
            (name or "").encode().lower().decode() for name in names
        )
        self.table = tables.read(source) if source in self.SOURCES else pd.DataFrame()
        self.is_valid = {pk, x, y} <= set(self.table) and {x, y} <= self.NUMERIC
        if self.is_valid:
            self.has_key = self.table[pk].is_unique and not self.table[pk].hasnans
            self.usable = tables.usable(source, [x, y])
            self.points = xy(self.usable, [x, y])


def test_run_cluster_requests(tables):
    existing_tables = set(ResolvedRequest.SOURCES)
    expected = []
    for row in tables.read("job_requests").query("job == 'cluster'").itertuples():
        request = ResolvedRequest(tables, row)
        if request.result in existing_tables:
            response = "exists", None, None
        elif not (
            request.is_valid
            and row.k >= 1
            and re.fullmatch("[a-z0-9_]{1,100}", request.result)
        ):
            response = "invalid", None, None
        elif not request.has_key:
            response = "bad_key", None, None
        else:
            existing_tables.add(request.result)
            response = (
                "done",
                len(request.points),
                min(row.k, n_locations(request.points)),
            )
        expected.append((row.request_id, *response))
    assert_rows(tables.run(clustering.run_cluster_requests, "request_id"), expected)


def test_run_score_requests(tables):
    expected = []
    for row in tables.read("job_requests").query("job == 'score'").itertuples():
        request = ResolvedRequest(tables, row)
        if not (request.is_valid and request.label in request.table):
            response = "invalid", None, None
        elif not request.has_key:
            response = "bad_key", None, None
        else:
            labels = request.usable[request.label]
            score = brute_force.compute_mean_silhouette(
                request.points[labels.notna()], labels.dropna()
            )
            response = "done", request.table[request.label].nunique(), score
        expected.append((row.request_id, *response))
    assert_rows(tables.run(scoring.run_score_requests, "request_id"), expected)


def test_reduce_and_cluster(tables):
    result, (people, traits) = tables.run(
        clustering.reduce_and_cluster, "pk_col"
    ), load_people_with_traits(tables)
    assert result["pk_col"].tolist() == people["person_id"].tolist()
    assert_converged(xy(result), result["clust_id"], 3)
    if len(result):
        variances, axes = brute_force.principal_axes(traits)
        assert_close(xy(result), (traits - traits.mean(axis=0)) @ axes[:2].T)
        assert_close(
            result["kept_share"], variances[:2].sum() / traits.var(axis=0).sum()
        )


def test_embedding_map(tables):
    result = tables.run(preparing.embedding_map, "vec_id")
    embeddings = tables.read("embeddings")
    pairs = zip(embeddings["vec_id"], embeddings["embedding"])
    valid_vectors = {
        key: vector
        for key, vector in pairs
        if np.shape(vector) == (64,) and np.isfinite(vector).all()
    }
    assert result["vec_id"].tolist() == list(valid_vectors)
    if valid_vectors:
        vectors = np.array(list(valid_vectors.values()), dtype=float)
        projections = (vectors - vectors.mean(axis=0)) @ brute_force.principal_axes(
            vectors
        )[1].T
        assert_close(xy(result), projections[:, :2])
        assert_close(result["residual"], np.linalg.norm(projections[:, 2:], axis=1))


def test_embedding_axes(tables):
    result, vectors = (
        tables.run(preparing.embedding_axes, "axis_no"),
        tables.read("embeddings")["embedding"],
    )
    vectors = np.array(
        [v for v in vectors if v is not None and len(v) == 64 and np.isfinite(v).all()],
        dtype=float,
    )
    variances = brute_force.principal_axes(vectors)[0] if len(vectors) else []
    assert result["axis_no"].tolist() == list(range(1, 65))
    assert_close(result["variance"], np.pad(variances, (0, 64 - len(variances))))
    assert_close(result["share"], result["variance"] / result["variance"].sum())


def test_density_clusters(tables):
    result = tables.run(clustering.density_clusters, "pk_col")
    assert_same_points(result, tables.points())
    labels, roles = brute_force.density_clusters(
        xy(result), 2.5, max(5, math.ceil(len(result) / 1000))
    )
    assert result["role"].tolist() == roles
    assert_close(result["clust_id"], labels)


def test_fill_gaps_from_clusters(tables):
    feature_cols = ["age", "height_cm", "weight_kg", "daily_steps"]
    people = tables.read("people")
    result = tables.run(clustering.fill_gaps_from_clusters, "person_id")
    features = xy(people, feature_cols)
    assert result["person_id"].tolist() == people["person_id"].tolist()
    if not len(result):
        return
    is_observed = np.isfinite(features)
    is_complete = is_observed.all(axis=1)
    is_labelled = is_observed.any(axis=1)
    assert result["clust_id"].notna().tolist() == is_labelled.tolist()
    assert (
        result["n_filled"].tolist()
        == ((~is_observed).sum(axis=1) * is_labelled).tolist()
    )

    centre_idx = result["clust_id"].fillna(1).to_numpy(dtype=int) - 1
    scale = features[is_complete].std(axis=0)
    assert_converged(features[is_complete] / scale, centre_idx[is_complete] + 1, 3)
    centres = brute_force.compute_cluster_means(
        features[is_complete], centre_idx[is_complete], np.zeros((3, 4))
    )
    distances = np.sqrt(
        np.where(
            is_observed[:, None], ((features[:, None] - centres) / scale) ** 2, 0
        ).sum(axis=2)
    )
    assert (
        distances[np.arange(len(centre_idx)), centre_idx]
        <= distances.min(axis=1) + 1e-9
    ).all()
    imputed_values = np.where(is_labelled[:, None], centres[centre_idx], np.nan)
    assert_close(
        xy(result, feature_cols), np.where(is_observed, features, imputed_values)
    )


def test_cluster_publish_and_report(tables):
    result = tables.run(clustering.cluster_publish_and_report, "pk_col")
    assert_same_points(result, tables.usable("labelled_points"))
    assert_converged(xy(result), result["clust_id"], 3)
    legends = (
        tables.read("legend_names")
        .query("set_name == 'short'")
        .dropna()
        .set_index("clust_id")["legend"]
    )
    assert result["legend"].tolist() == [
        legends.get(label, "Other") for label in result["clust_id"]
    ]
    assert (
        result["is_drawn"].tolist()
        == (~result.duplicated(["clust_id", "x_val"])).tolist()
    )
    assert_close(
        result["silhouette"],
        brute_force.compute_mean_silhouette(xy(result), result["clust_id"]),
    )
