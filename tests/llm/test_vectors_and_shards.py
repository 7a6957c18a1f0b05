"""Shuffled shards, centroids and whitening against plain versions."""

from collections import Counter

import numpy as np
import pytest

from changeflow.llm import centroids, sharding, whitening


@pytest.mark.parametrize("rows", [0, 1, 3, 97])
def test_the_shuffle_moves_every_number_and_can_be_undone(spark, rows):
    numbers = spark.range(rows).selectExpr("id", "id as place")
    moved = sharding.permute(numbers, "place", rows, seed=3)
    assert sorted(r.place for r in moved.collect()) == list(range(rows))
    assert all(r.id == r.place for r in sharding.permute(moved, "place", rows, seed=3, undo=True).collect())


def test_shards_are_even_and_do_not_depend_on_the_partitions(spark):
    rows = [(i, f"text {i}", 0) for i in range(60)] + [(7, "repeated key", 1)] * 9 + [(None, "no key", 2), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Shard int").selectExpr("*", "map(doc_id, text) as tags").where("doc_id is not null")
    docs = docs.unionByName(spark.createDataFrame(rows[-2:], "doc_id long, text string, Shard int"), allowMissingColumns=True)
    places = lambda df, seed: Counter((r.doc_id, r.text, r.row, r.shard, r.slot) for r in sharding.deal_to_shards(df, ["doc_id"], 4, seed).drop("tags").collect())
    dealt = places(docs, 5)
    assert dealt == places(docs.repartition(7), 5) != places(docs, 6)
    slots = {shard: sorted(p[4] for p in dealt if p[3] == shard) for shard in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sorted(map(len, slots.values())) == [17, 18, 18, 18]
    assert [p[2] for p in sorted(dealt, key=lambda p: (p[0] is not None, p[0] or 0, p[2]))] == list(range(71))

    asked = spark.createDataFrame([(p[3], p[4], p[2]) for p in dealt] + [(0, 18, None), (9, 0, None)], "shard int, slot long, expected long")
    assert all(r.row == r.expected for r in sharding.with_row_numbers(asked, 71, 4, seed=5).collect())
    assert sharding.deal_to_shards(docs.limit(0), ["doc_id"], 4).count() == 0


def test_shard_files_follow_slot_order(spark, workspace):
    sharding.write_shards(sharding.deal_to_shards(spark.range(200), ["id"], 3), workspace)
    rows = spark.read.parquet(workspace).selectExpr("*", "_metadata.file_path as file").collect()
    assert sorted(r.id for r in rows) == list(range(200))
    spans = {}
    for r in rows:
        spans.setdefault((r.shard, r.file), []).append(r.slot)
    assert all(len(s) == max(s) - min(s) + 1 for s in spans.values())


def nearest(points, centres):
    distance = ((points[:, None].astype(object) - centres[None]) ** 2).sum(axis=2).astype(np.int64)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [2, 1000])
def test_tree_search_equals_all_comparisons(spread):
    rng = np.random.default_rng(spread)  # with a spread of 2, most nearest centroids are tied
    centres, points = rng.integers(0, spread, (57, 5)), rng.integers(0, spread, (500, 5))
    number, distance = centroids.VantageTree(centres).nearest(points)
    assert (number.tolist(), distance.tolist()) == tuple(x.tolist() for x in nearest(points, centres))


def test_centroids_move_like_in_a_plain_version(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 3)).round(2)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), "x")]
    odd = [(901, None, "x"), (902, [1.0, None, 2.0], "x"), (903, [1.0, float("nan"), 2.0], "x"), (904, [float("inf"), 0.0, 0.0], "x"), (905, [1.0], "x")]
    frame = centroids.usable(spark.createDataFrame(rows + odd, "vec_id long, v array<double>, cluster string"), "v", 3)
    start = centres = centroids.first_centroids(frame, "v", "vec_id", 9, 0, 256)
    points = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    for _ in range(4):
        number, _ = nearest(points, centres)
        centres = np.array([points[number == k].sum(axis=0) // (number == k).sum() if (number == k).any() else c for k, c in enumerate(centres)])
    found = centroids.fit_centroids(frame, "v", "vec_id", 9, rounds=4)
    assert found.tolist() == centres.tolist() != start.tolist()
    clustered = {r.vec_id: (r.cluster, r.distance) for r in centroids.add_clusters(frame, "v", found).collect()}
    assert clustered == {r[0]: (n, d) for r, n, d in zip(rows, *(x.tolist() for x in nearest(points, centres)))}
    empty = frame.limit(0)
    assert centroids.add_clusters(empty, "v", centroids.fit_centroids(empty, "v", "vec_id", 9, rounds=2)).count() == 0


def test_eigenvectors_of_close_and_equal_values():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to the last digit of the higher precision
        turned = turned @ (3 * np.eye(12) - turned.T @ turned) / 2
    values = np.array([9, 5 + 1e-7, 5, 5 - 1e-7, 2, 2, 2, 1, 1e-3, 1e-6, 0, 0], np.longdouble)
    found, directions = whitening.refined_eigenvectors((turned * values) @ turned.T)
    assert np.abs(found - values).max() < 1e-14
    overlap = np.abs(turned.T @ directions)
    assert np.abs(overlap[:, [0, 1, 2, 3, 7, 8, 9]] - np.eye(12)[:, [0, 1, 2, 3, 7, 8, 9]]).max() < 1e-10
    assert np.abs((overlap[4:7, 4:7] ** 2).sum(axis=0) - 1).max() < 1e-12


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    vectors = np.column_stack([rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)), np.full(400, 7.0)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0], 1), (902, [1.0], 1), (903, [], 1), (904, [float("nan")] * 5, 1)]
    frame = whitening.usable(spark.createDataFrame(rows + odd, "vec_id long, v array<double>, Deviation int"), "v")
    model = whitening.fit_whitening(frame, "v", components=8)
    assert (model.rows, len(model.explained)) == (400, 4)  # one entry never changes
    assert sum(model.explained) == pytest.approx(1)
    found = whitening.add_whitened(frame, "v", model)
    whitened = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-12
    assert whitening.identity_error(found, 4) < 1e-12
    whole = np.floor(1024 * vectors).astype(np.int64)
    expected = ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found.orderBy("vec_id").collect()] == expected.tolist()


def test_whitening_without_rows_or_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    for part, rows in ((frame, 2), (frame.limit(0), 0)):
        kept = whitening.usable(part, "v")
        model = whitening.fit_whitening(kept, "v", components=2)
        assert [r.whitened for r in whitening.add_whitened(kept, "v", model).collect()] == [[]] * rows
        assert (model.explained, whitening.identity_error(kept, 0)) == ([], None)
