"""Jobs without a SQL statement of their result, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagstar.plans import catalog as C
from tagstar.plans import cleanup as K
from tagstar.plans import estimates as E
from tagstar.plans import reports as P

HEADER = ["album", "artist", "genre", "title", "track", "year", "length", "filename"]


def _rows(spark, root, table):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{table}.parquet").collect()]


def _catalog(spark, root):
    out = []
    for r in _rows(spark, root, "tag_rows"):
        if all(r[c] == c for c in HEADER):
            continue
        typed = dict(r)
        for c, bits in (("track", 32), ("year", 32), ("length", 64)):
            t = r[c].strip(" ") if r[c] is not None else None
            typed[c] = int(t) if t and t.isascii() and t.isdigit() and int(t) < 2 ** (bits - 1) else None
        out.append(typed)
    return out


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[ra] = rb


def _clusters(groups):
    """Clusters of two or more members: member -> (smallest member, size)."""
    by_root = defaultdict(set)
    for member, root in groups.items():
        by_root[root].add(member)
    out = {}
    for members in by_root.values():
        if len(members) >= 2:
            low = min(members)
            for m in members:
                out[m] = (low, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_artist_rename_clusters(spark, request, folder):
    root = request.getfixturevalue(folder)
    uf = UnionFind()
    artists = set()
    for r in _rows(spark, root, "tag_rows"):
        if all(r[c] == c for c in HEADER) or r["artist"] is None:
            continue
        uf.union(("a", r["artist"]), ("f", r["filename"]))
        artists.add(r["artist"])
    for r in _rows(spark, root, "tag_rescans"):
        if r["change"] == "upsert" and r["artist"] is not None:
            uf.union(("a", r["artist"]), ("f", r["filename"]))
            artists.add(r["artist"])
    want = _clusters({a: uf.find(("a", a)) for a in artists})
    got = {r.artist: (r.cluster, r.cluster_size) for r in E.artist_rename_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_file_clusters(spark, request, folder):
    root = request.getfixturevalue(folder)
    uf = UnionFind()
    files = set()
    for r in _catalog(spark, root):
        files.add(r["filename"])
        uf.find(("f", r["filename"]))
        if r["artist"] is not None and r["title"] is not None:
            uf.union(("f", r["filename"]), ("t", r["artist"], r["title"]))
        if r["artist"] is not None and r["album"] is not None and r["track"] is not None and 1 <= r["track"] <= 1000:
            uf.union(("f", r["filename"]), ("n", r["artist"], r["album"], r["track"]))
    want = _clusters({f: uf.find(("f", f)) for f in files})
    got = {r.filename: (r.cluster, r.cluster_size) for r in E.duplicate_file_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_artist_name_variants(spark, request, folder):
    root = request.getfixturevalue(folder)
    spellings, rows = defaultdict(set), Counter()
    for r in _rows(spark, root, "tag_rows"):
        if all(r[c] == c for c in HEADER) or r["artist"] is None:
            continue
        norm = " ".join(unicodedata.normalize("NFC", r["artist"]).casefold().split())
        spellings[norm].add(r["artist"])
        rows[norm] += 1
    want = {n: (sorted(s), rows[n]) for n, s in spellings.items() if len(s) >= 2}
    got = {r.norm_name: (list(r.spellings), r.rows) for r in K.artist_name_variants(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_catalog_drift(spark, request, folder):
    root = request.getfixturevalue(folder)
    cols = ["artist", "album", "year", "track", "title", "genre", "length"]
    docs, cat = defaultdict(set), defaultdict(set)
    for d in _rows(spark, root, "artist_docs"):
        for a in d["albums"] or []:
            if a is None:
                continue
            for s in a["songs"] or []:
                if s is None or s["filename"] is None:
                    continue
                docs[s["filename"]].add((d["artist"], a["album"], a["year"], s["track"], s["title"], s["genre"], s["length"]))
    for r in _catalog(spark, root):
        cat[r["filename"]].add(tuple(r[c] for c in cols))
    want = {}
    for f in set(docs) | set(cat):
        if docs.get(f, set()) == cat.get(f, set()):
            continue
        if f not in cat:
            want[f] = ("only_documents", [])
        elif f not in docs:
            want[f] = ("only_catalogue", [])
        else:
            changed = [c for i, c in enumerate(cols) if {t[i] for t in docs[f]} != {t[i] for t in cat[f]}]
            want[f] = ("changed", changed)
    got = {r.filename: (r.status, list(r.changed_columns)) for r in K.document_catalog_drift(spark, root).collect()}
    assert got == want


def test_estimates_within_bounds(spark, sf001):
    cat = [r for r in _rows(spark, sf001, "tag_rows") if not all(r[c] == c for c in HEADER)]
    n = len(cat)
    artists = {r["artist"] for r in cat if r["artist"] is not None}
    albums = {(r["album"], r["artist"]) for r in cat if r["album"] is not None and r["artist"] is not None}
    s = E.approx_catalog_stats(spark, sf001).first()
    assert s.total_rows == n
    assert abs(s.artists - len(artists)) <= 0.05 * len(artists)
    assert abs(s.albums - len(albums)) <= 0.05 * len(albums)

    counts = Counter(r["artist"] for r in cat if r["artist"] is not None)
    c20 = sorted(counts.values(), reverse=True)[19]
    top = {r.artist: r.est_rows for r in E.approx_top_artists(spark, sf001).collect()}
    assert len(top) == 20
    for artist, est in top.items():
        assert abs(est - counts[artist]) <= 0.001 * n
        assert counts[artist] >= c20 - 0.002 * n
    assert all(a in top for a, c in counts.items() if c > c20 + 0.002 * n)


def test_distinct_files_by_month(spark, sf001):
    import datetime as dt

    months = defaultdict(list)
    for r in _rows(spark, sf001, "tag_rows"):
        if not all(r[c] == c for c in HEADER):
            months[r["scanned_at"].astimezone(dt.timezone.utc).strftime("%Y-%m")].append(r["filename"])
    for r in _rows(spark, sf001, "tag_rescans"):
        months[r["scanned_at"].astimezone(dt.timezone.utc).strftime("%Y-%m")].append(r["filename"])
    got = {r.month: (r.rows, r.files) for r in E.approx_distinct_files_by_month(spark, sf001).collect()}
    assert set(got) == set(months)
    for m, names in months.items():
        assert got[m][0] == len(names)
        assert abs(got[m][1] - len(set(names))) <= 0.05 * len(set(names))


def test_genre_suggestions(spark, sf001):
    acc = E.genre_holdout_accuracy(spark, sf001).first()
    assert acc.held_out > 0 and acc.accuracy >= 0.6
    cat = _catalog(spark, sf001)
    unlabelled = sum(1 for r in cat if r["genre"] is None or r["genre"].strip(" ") == "")
    labels = {r["genre"] for r in cat if r["genre"] is not None and r["genre"].strip(" ") != ""}
    preds = E.predict_missing_genre(spark, sf001).collect()
    assert len(preds) == unlabelled
    assert all(p.predicted_genre in labels for p in preds)


def test_report_choice():
    assert P.choose_reports(None) == ["stats", "show", "validations", "extended-stats", "windowed-aggs"]
    assert P.choose_reports(["generate-json", "stats", "windowed-aggs"]) == ["stats", "windowed-aggs", "generate-json"]
    with pytest.raises(ValueError):
        P.choose_reports(["stats", "nonsense"])


def test_reports_share_one_source(spark, sf001, tmp_path):
    stacked = P.run_catalog_reports(spark, sf001, ["stats", "generate-json"], json_path=str(tmp_path / "j"))
    names = Counter(r.report for r in stacked.collect())
    assert names["stats"] == 1 and names["documents"] > 0


def test_default_reports_hold_the_rows_of_their_jobs(spark, sf001):
    rows = P.run_catalog_reports(spark, sf001).collect()
    jobs = {
        "stats": C.catalog_stats, "show": C.preview_tables, "validations": C.validate_catalog, "largest_albums": C.largest_albums,
        "album_size_histogram": C.album_size_histogram, "album_listing": C.album_listing,
    }
    assert {row.report for row in rows} <= set(jobs)
    for name, job in jobs.items():
        want = Counter(row.j for row in job(spark, sf001).select(F.to_json(F.struct("*")).alias("j")).collect())
        assert Counter(row.row_json for row in rows if row.report == name) == want, name
