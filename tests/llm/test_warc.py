"""Archives: exact round trip, repeated payloads, and the same bytes every time."""

import base64
import hashlib

import pytest
from pyarrow import fs

from stockroom.llm.warc import archive_pages_job, read_archives, write_archives


def expected(pages, least=0):
    first, out = {}, {}
    for page, html in sorted(pages, key=lambda p: p[0]):
        data = (html or "").encode()
        kept = first.setdefault(data, page) if len(data) >= least else page
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page] = (len(data), name, "response" if kept == page else "revisit", None if kept == page else kept)
    return out


def found(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def made_up_pages():
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", "", None, "x" * 300_000, "<p>é\r\n\r\nWARC/1.1\r\n</p>", "\n", "WARC"] + ["same"] * 40
    return [(1000 - 7 * i, f"http://a.example/{i} é\n", h) for i, h in enumerate(html)] + [(-5, None, "same")]


@pytest.mark.parametrize("least", [0, 1, 5])
def test_round_trip(spark, out_dir, least):
    pages = made_up_pages()
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, number string")
    folders = [out_dir("archives"), "file://" + out_dir("archives")]
    for folder in folders:
        manifest = write_archives(df.repartition(3), folder, least_bytes=least, file_bytes=2000)
        assert sum(r.records for r in manifest.collect()) == len(pages)
    back = read_archives(spark, folders[0]).cache()
    assert found(back) == expected([(p, h) for p, _, h in pages], least)
    payloads = {r.page_id: r.payload for r in back.collect()}
    for page, _, html in pages:
        assert payloads[page] is None or bytes(payloads[page]) == (html or "").encode()
    bytes_of = lambda folder: {
        f.base_name: fs.LocalFileSystem().open_input_stream(f.path).read()
        for f in fs.LocalFileSystem().get_file_info(fs.FileSelector(folder.removeprefix("file://"))) if f.base_name.endswith(".gz")
    }
    assert bytes_of(folders[0]) == bytes_of(folders[1]) != {}


def test_same_files_however_the_pages_are_split(spark, out_dir):
    pages = spark.range(40_000).selectExpr("(id * 7919) % 1000003 as page_id", "'http://a.example/' as url", "repeat(sha(cast(id as string)), int(id % 9)) as html")
    manifests = []
    for split in (2, 11):
        folder = out_dir("archives")
        manifests.append({tuple(r) for r in write_archives(pages.repartition(split), folder, file_bytes=50_000).collect()})
    assert manifests[0] == manifests[1] and len(manifests[0]) > 32 and sum(r[1] for r in manifests[0]) == 40_000
    assert max(r[1] for r in manifests[0]) < 4 * 40_000 / len(manifests[0])


def test_empty_table(spark, out_dir):
    folder = out_dir("archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()]
    if len(dict(pages)) == len(pages):
        assert found(archive_pages_job(spark, root)) == expected(pages)
