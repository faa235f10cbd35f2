import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from citaflow.llm.warc import archive_records, page_archive, register_warc


def _pages():
    texts = ["<p>" + "é" * 60, "<p>" + "é" * 60, "short", "short", None, "", "WARC/1.1\r\n\r\n" * 9000, "<b>" * 50_000, "<p>" + "é" * 60]
    return [(key * 3, f"http://a.net/{key}\r\nX: y" if key else None, text, "x") for key, text in enumerate(texts)] + [(None, None, "without id", "x")]


def _expected(rows):
    firsts, found = {}, set()
    for key, _, text, _ in rows:
        data = (text or "").encode()
        first = firsts.setdefault(data, key) if len(data) >= 100 else key
        found.add((key, len(data), hashlib.sha256(data).hexdigest(), "response" if first == key else "revisit", None if first == key else first))
    return found


def test_pages_survive_the_archive(spark, tmp_path):
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string, payload string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert {tuple(row) for row in page_archive(spark, str(tmp_path)).collect()} == _expected(_pages())
    empty = tmp_path / "empty"
    pages.limit(0).write.parquet(str(empty / "pages.parquet"))
    assert page_archive(spark, str(empty)).count() == 0


def test_predicates_and_columns_reach_the_reader(spark, tmp_path):
    register_warc(spark)
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string, payload string")
    archive_records(pages).write.format("warc").mode("append").save(str(tmp_path / "out"))

    def heads():
        return spark.read.format("warc").schema("record_id string, record_type string, target_uri string").load(str(tmp_path / "out"))

    revisits = heads().where("record_type = 'revisit'")
    assert {row.record_id for row in revisits.collect()} == {"<urn:page:3>", "<urn:page:24>"}
    assert heads().where(F.col("record_type").isin("response", "revisit") & (F.col("record_id") == "<urn:page:6>")).count() == 1
    assert "http://a.net/1%0D%0AX: y" in {row.target_uri for row in heads().collect()}


def test_archives_are_plain_gzip(spark, tmp_path):
    register_warc(spark)
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string, payload string").coalesce(1)
    archive_records(pages).coalesce(1).write.format("warc").mode("append").save(str(tmp_path / "out"))
    (name,) = [name for name in os.listdir(tmp_path / "out") if name.endswith(".gz")]
    with gzip.open(tmp_path / "out" / name) as file:
        data = file.read()
    assert data.startswith(b"WARC/1.1\r\n") and data.count(b"\r\nWARC-Record-ID: ") == len(_pages())


def _foreign(records):
    """Records as other tools write them: names in other case, no length of the payload."""
    texts = []
    for kind, content, block in records:
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{len(texts)}>\r\nwarc-payload-digest:sha1:ABC\r\nContent-Type: {content}\r\nContent-Length: {len(block)}"
        texts.append(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    return texts


def test_archives_from_elsewhere(spark, tmp_path):
    register_warc(spark)
    message = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>body\r\n\r\nmore"
    texts = _foreign([("warcinfo", "application/warc-fields", b"software: x"), ("response", "application/http; msgtype=response", message), ("revisit", "application/http", b"")])
    (tmp_path / "a.warc").write_bytes(b"".join(texts))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, texts)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(texts)))
    (tmp_path / "notes.txt").write_text("no archive")
    rows = spark.read.format("warc").load(str(tmp_path)).select("record_type", "payload", "payload_bytes", "payload_digest").collect()
    one = [("warcinfo", b"software: x", 11, "sha1:ABC"), ("response", b"<p>body\r\n\r\nmore", 15, "sha1:ABC"), ("revisit", None, 0, "sha1:ABC")]
    assert sorted((row[0], row[1] and bytes(row[1]), *row[2:]) for row in rows) == sorted(one * 3)


@pytest.mark.parametrize("own", [True, False])
def test_a_cut_off_archive_is_an_error(spark, tmp_path, own):
    register_warc(spark)
    if own:
        pages = spark.createDataFrame([(1, None, os.urandom(40_000).hex())], "page_id long, url string, html string")
        archive_records(pages).coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
        (path,) = tmp_path.glob("*.gz")
    else:
        path = tmp_path / "a.warc"
        path.write_bytes(_foreign([("response", "text/html", b"x" * 500)])[0])
    data = path.read_bytes()
    for length in (len(data) // 2, 60):
        path.write_bytes(data[:length])
        for columns in ("record_id string", "record_id string, payload binary"):
            with pytest.raises(Exception, match="ends inside a record"):
                spark.read.format("warc").schema(columns).load(str(tmp_path)).collect()
