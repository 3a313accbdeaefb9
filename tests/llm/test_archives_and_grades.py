"""Damaged archives and odd rows. All pages, documents and damage are made up for the tests."""

import gzip
import zlib

from tablesmith.llm import quality_classifier, web_archive
from tablesmith.llm.common import new_folder

DATE = "2024-01-01T00:00:00Z"
PAGE = "page_id long, url string, html string"


def record(i):
    return zlib.decompress(web_archive._record("response", str(i), "u", f"page {i} ".encode() * 400, None, DATE), 31)


def ids(rows):
    return [r["record_id"] and int(r["record_id"][10:-1]) for r in rows if r["kind"] != web_archive.GAP]


def gaps(rows):
    return [(r["offset"], r["length"], r.get("payload_bytes")) for r in rows if r["kind"] == web_archive.GAP]


def test_good_records_around_a_bad_one_in_the_same_member():
    bad = record(1).replace(b"page 1 ", b"page X ", 1)
    member = gzip.compress(record(0) + bad + record(2))
    found = list(web_archive.salvage(member + gzip.compress(record(3))))
    assert ids(found) == [0, 2, 3]
    assert gaps(found) == [(0, len(member), len(bad))]


def test_a_member_cut_short_gives_its_first_records_and_those_after_it():
    for level in (0, 6):
        cut = gzip.compress(record(0) + record(1) + record(2), level)[: -40 if level else -2000]
        found = list(web_archive.salvage(cut + gzip.compress(record(3))))
        assert ids(found) == [0, 1, 3]
        assert gaps(found) == [(0, len(cut), None)]


def test_a_member_over_many_chunks_and_an_empty_one():
    records = b"".join(web_archive._record("response", str(i), "u", bytes(range(256)) * 10 + b"%d" % i, None, DATE) for i in range(50))
    together = gzip.compress(b"".join(record(i) for i in range(3000)), 1)
    assert len(together) > 5 * web_archive._CHUNK
    found = list(web_archive.salvage(records + gzip.compress(b"") + together))
    assert ids(found) == [*range(50), *range(3000)] and not gaps(found)


def test_pages_without_id_repeated_pages_and_no_pages(spark):
    rows = [(5, "a", "same"), (5, "a", "same"), (None, "b", "same"), (None, None, "alone"), (7, "c", None)]
    path = new_folder(spark, "odd-archive")
    web_archive.write_pages(spark.createDataFrame(rows, PAGE), path)
    got = sorted((r.record_id, r.kind, r.refers_to or "") for r in web_archive.read_archives(spark, path).collect())
    five, none = "<urn:page:5>", "<urn:page:None>"
    assert got == [(five, "response", ""), (five, "response", ""), ("<urn:page:7>", "response", ""),
                   (none, "response", ""), (none, "revisit", five)]
    path = new_folder(spark, "no-archive")
    web_archive.write_pages(spark.createDataFrame([], PAGE), path)
    assert web_archive.read_archives(spark, path).count() == 0


def test_grades_of_odd_rows(spark):
    schema = "doc_id long, text string, grade string, id string"
    rows = [(i, ("fine " if i % 2 else "awful ") * 5, "x", "y") for i in range(40)]
    docs = spark.createDataFrame([*rows, (1, "fine", None, None), (None, None, None, None), (99, "", None, None)], schema)
    ratings = spark.createDataFrame([*[(i, i % 2) for i in range(40)], (3, None), (None, 1), (1000, 0)], "id long, grade int")
    model = quality_classifier.train(docs, ratings, bits=10)
    graded = quality_classifier.grade(docs, model).collect()
    assert len(graded) == 43
    assert all((r.top_probability > 0.5) == bool(r.id % 2) for r in graded if r.id is not None and r.id < 40)
    # Without ratings or documents there is nothing to learn, and no text is better than another.
    for d, r in ((docs, ratings.limit(0)), (docs.limit(0), ratings), (docs, ratings.where("grade = 1"))):
        even = quality_classifier.grade(docs, quality_classifier.train(d, r, bits=10))
        assert {x.top_probability for x in even.collect()} == {0.5}
    assert quality_classifier.grade(docs.limit(0), model).count() == 0
