"""Web archives, spelling variants and vector clusters against plain loops.  All pages,
words and vectors here are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm.centroids import clustered
from lodestar.llm.spelling import near_words, spelling_variants, text_words
from lodestar.llm.warc import read_archives, write_archives
from lodestar.session import fresh_path

LONG = "<html>" + "long page é " * 200


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.example/ü x", LONG), (2, "http://b.example/", LONG), (9, None, LONG), (4, "http://c.example/\r\nX: y", None),
            (5, "http://d.example/", ""), (6, "http://e.example/", "short\r\n\r\npage"), (7, "http://f.example/", "short\r\n\r\npage"),
            (8, "http://g.example/", LONG * 50), (8, "http://g.example/", LONG * 50), (None, "http://h.example/", LONG)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("file", F.lit("clash"))


def test_archives_give_back_every_page(spark, pages):
    path = fresh_path(spark, "test-archives")
    index = write_archives(pages, path)
    got = sorted(((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
                  for r in read_archives(index, path).collect()), key=str)
    want = []
    for page in pages.collect():
        payload = (page.html or "").encode()
        revisit = page.html == LONG and page.page_id != 9
        want.append((str(page.page_id or ""), "revisit" if revisit else "response", "9" if revisit else None,
                     len(payload), hashlib.sha1(payload).hexdigest(), None if revisit else payload))
    assert got == sorted(want, key=str)


def test_selected_records_alone_are_read(spark, pages):
    path = fresh_path(spark, "test-archives")
    index = write_archives(pages, path)
    chosen = read_archives(index.filter("url in ('http://d.example/', 'http://f.example/')"), path).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in chosen) == [("5", b""), ("7", b"short\r\n\r\npage")]
    assert write_archives(pages.limit(0), fresh_path(spark, "test-archives")).count() == 0


def test_records_keep_the_archive_format(spark, pages):
    """A reader that knows only the format finds each record by its header."""
    import gzip

    from pyarrow import fs
    path = fresh_path(spark, "test-archives")
    names = {r.file for r in write_archives(pages, path).select("file").distinct().collect()}
    store, folder = fs.FileSystem.from_uri(path)
    kinds = []
    for name in names:
        data = gzip.decompress(store.open_input_file(f"{folder}/{name}").readall())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            assert head.startswith(b"WARC/1.1\r\n") and b"X" not in fields
            size = int(fields[b"Content-Length"])
            assert data[size:size + 4] == b"\r\n\r\n"
            kinds.append(fields[b"WARC-Type"])
            data = data[size + 4:]
    assert sorted(kinds) == [b"response"] * 7 + [b"revisit"] * 3


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_near_words_equal_all_pairs(spark):
    random = np.random.default_rng(4)
    words = {"".join(random.choice(list("abéÉ×"), random.integers(1, 8))) for _ in range(700)} | {"", "a", "aaaaaaaa"}
    got = {(r.word, r.near) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)} and len(got) > 500


def test_variants_follow_forms_to_the_root(spark):
    docs = spark.createDataFrame(
        [(1, "Winter " * 40 + "wintér " * 12 + "wintéry " * 3), (1, "wintor, WINTOR wintor; \nsummer summer sümmer"),
         (2, None), (3, ""), (None, "summer sümmer sümmer sum"), (4, "harbour " * 3 + "harbor " * 5 + "ÉTÉÉÉ " * 3 + "étéÉÉ " * 9)],
        "doc_id long, text string").withColumns({"word": F.lit("clash"), "n": F.lit("clash")})
    got = {r.word: tuple(r)[1:] for r in spelling_variants(text_words(docs)).collect()}
    assert got == {
        "winter": (None, "winter", 40, 2, None), "wintér": ("winter", "winter", 12, 3, 40),
        "wintéry": ("wintér", "winter", 3, 1, 12), "wintor": ("winter", "winter", 3, 2, 40),
        "summer": (None, "summer", 3, 1, None), "sümmer": (None, "sümmer", 3, 1, None),
        "harbour": (None, "harbour", 3, 1, None), "harbor": (None, "harbor", 5, 1, None),
        "ÉtÉÉÉ": (None, "ÉtÉÉÉ", 3, 0, None), "étéÉÉ": (None, "étéÉÉ", 9, 0, None)}
    assert spelling_variants(text_words(docs.limit(0))).count() == 0


def test_clusters_equal_measuring_every_centroid(spark):
    random = np.random.default_rng(8)
    centers = random.normal(0, 1, (6, 8))
    rows = [(i, [float(x) for x in centers[i % 6] + random.normal(0, 0.3, 8)]) for i in range(900)]
    rows += [rows[3]] * 300 + [(None, rows[5][1]), (5000, [0.25] * 8)]
    bad = [(6000, None), (6001, []), (6002, [0.5] * 7), (6003, [None] + [0.5] * 7), (6004, [float("nan")] * 8),
           (6005, [float("-inf")] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    got = sorted(((r.vec_id or -1, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256)
                  for r in clustered(table, k=7, rounds=2, dims=8, scale=10).collect()))

    points = sorted(((hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest(), i or (-1 if i is None else 0),
                      [int(np.floor(10 * x)) for x in v]) for i, v in rows))
    found = np.array([p for *_, p in points])
    means = found[:7].copy()
    for last in (False, False, True):
        far = ((found[:, None] - means) ** 2).sum(2)
        near = far.argmin(1)
        if not last:
            for c in set(near):
                means[c] = found[near == c].sum(0) // (near == c).sum()
    least = far.min(1)
    want = sorted((i or -1, int(c), int(d), int(least[near == c].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, means[c])).encode()).hexdigest())
                  for (_, i, _), c, d in zip(points, near, least))
    assert got == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.cluster, r.distance) for r in clustered(table, dims=2).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert clustered(table.limit(0), dims=2).count() == 0 and clustered(table, dims=3).count() == 0
