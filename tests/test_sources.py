"""File sources on small files written by the test."""

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestar.sources import feeds, files

# made-up supplier files, with a stray header, padded and unparseable numbers
GOOD = "product_id,quantity,supplier,updated_at\n16,10,Acme,2026-01-05\n 17 ,n/a,Acme,2026-01-05\nproduct_id,quantity,supplier,updated_at\n18,1200,Acme,\n"
BAD_HEADER = "product_id,supplier\n1,Acme\n"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_stock_csv_reads_text_and_checks_required_columns(spark):
    d = tempfile.mkdtemp(prefix="lodestar-csv-")
    _write(d, "stock_a.csv", GOOD)
    rows = files.read_stock_csv(spark, d).collect()
    assert [r.quantity for r in rows] == ["10", "n/a", "quantity", "1200"]
    assert {r.file_name for r in rows} == {"stock_a.csv"}
    lines = (files.read_stock_csv(spark, d).drop(files.CORRUPT)
             .withColumn("batch_id", F.lit("b"))
             .withColumn("line_no", F.monotonically_increasing_id()))
    typed, quarantine = feeds.ingest_stock_csv(lines)
    assert sorted((r.product_id, r.quantity) for r in typed.collect()) == [(16, 10), (18, 1200)]
    assert [r.quantity for r in quarantine.collect()] == ["n/a"]
    bad = tempfile.mkdtemp(prefix="lodestar-csv-")
    _write(bad, "stock_b.csv", BAD_HEADER)
    with pytest.raises(ValueError):
        files.read_stock_csv(spark, bad)


def test_file_checksums_match_sha256(spark):
    d = tempfile.mkdtemp(prefix="lodestar-sum-")
    _write(d, "a.csv", GOOD)
    _write(d, "b.csv", BAD_HEADER)
    got = {os.path.basename(r.path): r.sha256 for r in files.file_checksums(spark, d).collect()}
    assert got == {"a.csv": hashlib.sha256(GOOD.encode()).hexdigest(),
                   "b.csv": hashlib.sha256(BAD_HEADER.encode()).hexdigest()}


def test_page_chain_validation_cases(spark):
    from lodestar.sources.tables import SCHEMAS
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    item = [(1, 1, 1.0, "PK", "card", "x")]
    # made-up page chains: (stream_id, page_offset, next_offset, items)
    chains = {
        1: [(0, 100, item), (100, 200, item), (200, None, item)],            # valid
        2: [(0, 100, item), (100, None, item), (100, None, item)],           # identical refetch: valid
        3: [(0, 100, item), (100, None, item), (100, None, None)],           # two different pages at 100
        4: [(0, 100, item), (100, 200, item)],                                # no tail
        5: [(0, 0, item), (100, None, item)],                                 # cursor does not advance
        6: [(0, 200, item), (100, 200, item), (200, None, item)],            # skips page 100
        7: [(0, None, None)],                                                 # null items
        8: [(100, None, item)],                                               # does not start at 0
        9: [(0, None, item), (100, None, item)],                              # two tails
    }
    rows = [(sid, f"batch-{sid}", off, nxt, t, its) for sid, pages in chains.items() for off, nxt, its in pages]
    df = spark.createDataFrame(rows, SCHEMAS["payment_pages"])
    landed, quarantine = feeds.land_payment_pages(df)
    bad = {r.stream_id for r in quarantine.collect()}
    assert bad == {3, 4, 5, 6, 7, 8, 9}
    assert {r.stream_id for r in landed.collect()} == {1, 2}
    assert landed.where("stream_id = 2").count() == 2


def test_csv_columns_go_by_name(spark, tmp_path):
    from lodestar.sources import files
    (tmp_path / "a.csv").write_text("quantity,product_id,updated_at,supplier\n7,21,2026-01-05,acme\n")
    row = files.read_stock_csv(spark, str(tmp_path)).first()
    assert (row.product_id, row.quantity, row.supplier) == ("21", "7", "acme")
    (tmp_path / "b.csv").write_text("product_id,quantity,supplier,updated_at\n21,7,acme,2026-01-05\n")
    with pytest.raises(Exception):
        files.read_stock_csv(spark, str(tmp_path)).collect()
