"""Clusters are found on short digests, whatever the length of names and keys."""

from __future__ import annotations

from tagstar.operators import clusters


def test_only_digests_are_linked(spark, monkeypatch):
    """Made-up members with long names: the rounds see 16 bytes for each; NULLs link nothing."""
    long = "x" * 500
    rows = [(f"{long}b", "k1"), (f"{long}a", "k1"), (f"{long}b", "k2"), (f"{long}c", "k2"), (f"{long}d", None), (f"{long}e", None), (None, "k1"), (f"{long}f", "k3")]
    seen, find = [], clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", lambda edges: seen.append(edges) or find(edges))
    found = clusters.clusters_of(spark.createDataFrame(rows, "member string, key string")).collect()
    assert {tuple(row) for row in found} == {(f"{long}{x}", f"{long}a", 3) for x in "abc"} and len(found) == 3
    assert all(len(value) == 16 for row in seen[0].collect() for value in row)
