"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a share of the words of the mix by its weight, but no more
than a few times the words it has. Its documents then start with one and the
same fractional number of copies. Pivotal rounding takes two documents at a time
and moves words between them at random until one has a whole number of copies,
so the source's total never changes. Leaves of bounded size do this side by
side; the one document that each leaves over goes on to the next level of a tree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.sources.storage import write_new_table

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of all sources together, and copies of a document at most.
SHARE, MOST = 1.5, 2
#: Documents that one task rounds together.
LEAF = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def _ranked(sources: DataFrame) -> DataFrame:
    """Sources with their place, from 0, by code point and null last."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    schema = T.StructType([*sources.schema.fields, T.StructField("place", T.LongType())])
    return sources.sparkSession.createDataFrame(ordered.rdd.zipWithIndex().map(lambda x: (*x[0], x[1])), schema)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """source, source_size and target: the words that the mix takes of each source.

    Weights are given to the sources in order, again and again. What a source
    cannot take, because its target stops at ``most`` times its size, goes to the
    others by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = write_new_table(_ranked(totals).withColumn("weight", weight), "mix_sources")
    limit, budget, rate, full = most * F.col("source_size"), None, 0.0, -1
    while True:
        at_limit = rate * F.col("weight") >= limit
        row = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(at_limit, limit)).alias("taken"),
                          F.sum(F.when(~at_limit, F.col("weight"))).alias("open"), F.count(F.when(at_limit, 1)).alias("full")).first()
        budget = min(share, most) * (row.words or 0)
        if row.full == full or not row.open:
            break
        full, rate = row.full, (budget - (row.taken or 0)) / row.open
    return sources.select("source", "source_size", "n_docs", F.when(F.lit(not row.open), limit).otherwise(F.least(limit, rate * F.col("weight"))).cast("double").alias("target"))


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fraction of all rows but one to 0 or 1; the sum of size times fraction stays the same.

    Large documents go first, so that what is left over is small.
    """
    rows = rows.sort_values(["size", "dice", "key"], ascending=[False, True, True], kind="stable", ignore_index=True)
    sizes, dice, parts = rows["size"].tolist(), rows["dice"].tolist(), rows["fraction"].tolist()
    i = None
    for j, fraction in enumerate(parts):
        if not 0 < fraction < 1:
            continue
        if i is None:
            i = j
            continue
        a, b = sizes[i], sizes[j]
        up = min((1 - parts[i]) * a, fraction * b)  # words that may move from j to i
        down = min(parts[i] * a, (1 - fraction) * b)
        moved = up if dice[j] * (up + down) < down else -down
        both = [min(1.0, max(0.0, x)) for x in (parts[i] + moved / a, fraction - moved / b)]
        both = [round(x) if abs(x - round(x)) < 1e-9 else x for x in both]
        parts[i], parts[j] = both
        if not 0 < parts[i] < 1:
            i = j if 0 < parts[j] < 1 else None
    rows["fraction"] = [float(x) for x in parts]
    return rows


def _dice(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def copies(sizes: DataFrame, targets: DataFrame, leaf: int = LEAF) -> DataFrame:
    """``sizes`` (doc_id, source, size) with source_size, target and the whole number of copies of each document."""
    key = F.xxhash64(F.lit(11), "doc_id")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target",
        F.floor(share + 1e-12).cast("int").alias("whole"), F.greatest(share - F.floor(share + 1e-12), F.lit(0.0)).alias("fraction"),
        F.pmod(key, F.ceil(F.col("t.n_docs") / leaf)).alias("leaf"), _dice(F.lit(5), "doc_id").alias("dice"), key.alias("key"))
    # An empty document adds nothing to either side.
    joined = joined.withColumn("fraction", F.when(F.col("size") > 0, F.col("fraction")).otherwise(0.0))
    first = write_new_table(joined.groupBy("source", "leaf").applyInPandas(_round_group, joined.schema), "mix_rounded")

    open_ = (F.col("fraction") > 0) & (F.col("fraction") < 1)
    left = first.filter(open_).select("source", "leaf", "size", "fraction", "dice", "key", F.col("leaf").alias("group"))
    settled, level = None, 0
    while True:
        level += 1
        left = write_new_table(left.withColumn("group", F.floor(F.col("group") / leaf)).withColumn("dice", _dice(F.lit(5 + level), "key", "leaf")), "mix_left")
        row = left.agg(F.count("*").alias("n"), F.max("group").alias("most")).first()
        done = write_new_table(left.groupBy("source", "group").applyInPandas(_round_group, left.schema), "mix_left")
        last = not row.most
        # The last document of a source goes to the nearer whole number.
        whole = done.withColumn("fraction", F.round("fraction")) if last else done.filter(~open_)
        settled = whole if settled is None else settled.union(whole)
        if last:
            break
        left = done.filter(open_)
    extra = settled.select("source", "leaf", F.col("fraction").alias("extra"))
    return (first.alias("f").join(extra.alias("e"), F.expr("f.source <=> e.source AND f.leaf = e.leaf AND f.fraction > 0 AND f.fraction < 1"), "left")
            .select("f.doc_id", "f.source", "f.size", "f.source_size", "f.target",
                    (F.col("f.whole") + F.coalesce("e.extra", "f.fraction")).cast("long").alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How many copies of every document the mix takes.

    ``docs`` has doc_id, source and text. A document's size is its number of
    words; null and empty texts have size 0 and get the copies that their source
    has in full. Null is a source like any other. Rows with equal ids are rounded
    one by one. Each source's words come as near to its target as whole documents
    allow: within half of one document.
    """
    sizes = write_new_table(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix_sizes")
    return copies(sizes, source_targets(sizes, weights, share, most)).withColumn("taken", F.col("copies") * F.col("size"))


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_".join(["copy", *docs.columns])


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The mix itself: every document, with all its columns, as often as the mix takes it.

    Null and empty texts are taken as often as every document of their source is at
    least. A very long text is taken whole or not at all. Rows with equal ids are all
    taken as often as the one that is taken most.
    """
    taken = mix_sources(docs, weights, share, most).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    columns = [docs[c] for c in docs.columns]
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"])).withColumn(_free_name(docs), F.explode(F.array_repeat(F.lit(0), taken["copies"]))).select(*columns)
