"""Shards against plain sums, and binary search of borders against a plain count."""

from __future__ import annotations

import bisect
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tablelab.llm import sharding
from tablelab.llm.ranges import borders_below, id_ranges

SCHEMA = "doc_id long, text string, shard string, key string"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 1000])
def test_borders_below(spark, count):
    borders = sorted(random.Random(count).choices(range(500), k=count))
    found = spark.range(-3, 503).select("id", borders_below(borders, F.col("id"), "long").alias("n")).collect()
    assert [r.n for r in found] == [bisect.bisect_right(borders, r.id) for r in found]


def test_thousands_of_ranges_hold_about_as_many_documents(spark):
    docs = spark.range(50_000).withColumnRenamed("id", "doc_id")
    part, count = id_ranges(docs, 1_000)
    sizes = [r["count"] for r in docs.groupBy(part.alias("part")).count().collect()]
    assert len(sizes) == count > 900 and max(sizes) < 150


def check(docs, shards: int, slack: int) -> None:
    """Every row has one place, in order of doc_id, without gaps, and shards differ from equal bytes by ``slack`` at most."""
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    table = sharding.shard_documents(docs, shards)
    assert sorted(map(str, rows)) == sorted(str((r.document.doc_id, r.document.text)) for r in table.collect())
    assert table.select("document.*").columns == docs.columns
    found = sorted(sharding.shard_digests(table).collect(), key=lambda r: (r.shard, r.slot))
    ids = [-(1 << 63) if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    sums = [0] * shards
    for shard in range(shards):
        own = [r for r in found if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        sums[shard] = sum(r["size"] for r in own)
    want = sum(len((t or "").encode()) + 1 for _, t in rows)
    assert sum(sums) == want
    assert max(abs(s - want / shards) for s in sums) <= slack
    digests = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    assert digests == sorted((r["size"], r.text_crc32) for r in found)


@pytest.mark.parametrize("spread, piece", [(1, 128_000_000), (1 << 45, 20_000)])
def test_shards_have_near_equal_bytes(spark, monkeypatch, spread, piece):
    monkeypatch.setattr(sharding, "PIECE_BYTES", piece)
    made = random.Random(spread)
    # Made-up texts: short ones, and among the first ids long ones.
    rows = [(made.randrange(9_000) * spread - 5, "ä" * made.randrange(1, 3_000 if i < 300 else 30), "x", "y") for i in range(3_000)]
    check(spark.createDataFrame(rows, SCHEMA), 16, 3_000 * 2)
    check(spark.createDataFrame(rows, SCHEMA).repartition(40), 5, 3_000 * 2)


def test_many_texts_with_one_id_are_spread(spark):
    rows = [(7, f"text {i}", None, None) for i in range(2_000)] + [(i, "other", None, None) for i in range(2_000)]
    check(spark.createDataFrame(rows, SCHEMA), 8, 40)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, "no id", None, None), (5, "", None, None), (5, "", None, None), (-9, "x" * 300_000, None, None), (8, "é漢", "s", "k")]
    check(spark.createDataFrame(rows, SCHEMA), 4, 300_000)
    check(spark.createDataFrame(rows[:1], SCHEMA), 16, 1)
    check(spark.createDataFrame([], SCHEMA), 16, 0)
