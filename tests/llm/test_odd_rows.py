"""Every document operator and pipeline stage on empty tables and on small tables of odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelab.llm import additive, fingerprints, language, licences, packing, quality_trees, simhash, source_mix, token_files, toxicity
from tablelab.llm.batches import remainder
from tablelab.llm.queries import VOCABULARY
from tablelab.llm.tokens import tokenizer_file
from tablelab.sources.storage import new_table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, part string, copies string, copy string, _print string"
LABELS = "doc_id long, quality int, toxic int"


def token_round_trip(docs):
    path = new_table_path(docs.sparkSession, "odd_token_files")
    token_files.write_token_files(docs, tokenizer_file(VOCABULARY), path)
    return token_files.checksums(token_files.read_token_files(docs.sparkSession, path))


PER_DOCUMENT = {
    "quality": lambda d, l: additive.quality_scores(d, l, remainder(3) == 1),
    "fingerprints": lambda d, l: fingerprints.fingerprint_edits(d, 3),
    "languages": lambda d, l: language.languages(d, remainder(3) == 1),
    "verdicts": quality_trees.quality_verdicts,
    "mix": lambda d, l: source_mix.mix_sources(d),
    "toxicity": lambda d, l: toxicity.toxicity_scores(d, l, remainder(5) == 0),
    "near duplicates": lambda d, l: simhash.near_duplicates(d),
    "packing": lambda d, l: packing.pack_documents(d, tokenizer_file(VOCABULARY)).filter("piece = 0"),
    "token files": lambda d, l: token_round_trip(d),
    "licences": lambda d, l: licences.licence_scan(d),
}
WITH_ALL_COLUMNS = {
    "clear language": lambda d, l: language.keep_clear_language(d),
    "good quality": quality_trees.keep_good_quality,
    "without near duplicates": lambda d, l: simhash.drop_near_duplicates(d),
    "mixed": lambda d, l: source_mix.mixed_documents(d),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Made-up texts; the last columns have names that the operators use themselves.
    texts = [None, "", " \n\t", "word", "word", "12 34", "漢字 é", "a b c d e f g h i j k l", "long words " * 30_000, "x" * 200_000, "same text here", "same text here"]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", None, None, "p", "c", "d", "e") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[7], (None, "no id", None, None, None, 1.0, *[None] * 4), (None,) * 10], SCHEMA)


@pytest.fixture(scope="module")
def odd_labels(spark):
    return spark.createDataFrame([(0, 0, 0), (7, 1, None), (8, None, 1), (3, 1, 0), (None, 1, 1), (99, 0, 0)], LABELS)


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_result_per_row(spark, odd_docs, odd_labels, name):
    found = PER_DOCUMENT[name](odd_docs, odd_labels)
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda x: (x is None, x))
    assert ids(found) == ids(odd_docs)


@pytest.mark.parametrize("name", WITH_ALL_COLUMNS)
def test_stages_keep_the_columns(spark, odd_docs, odd_labels, name):
    found = WITH_ALL_COLUMNS[name](odd_docs, odd_labels)
    assert found.columns == odd_docs.columns
    assert found.exceptAll(odd_docs.unionAll(odd_docs)).count() == 0


@pytest.mark.parametrize("name", [*PER_DOCUMENT, *WITH_ALL_COLUMNS])
def test_empty_tables(spark, name):
    empty, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert (PER_DOCUMENT | WITH_ALL_COLUMNS)[name](empty, labels).count() == 0


def test_crowded_fingerprints_are_linked_like_any_others(spark, monkeypatch):
    numbers = [0, 1, 3, 7, 255, 1 << 40, (1 << 40) | 1, 0b11 << 62, 1 << 62, 0x0F0F0F0F, 0x0F0F0F0E, 0x00FF00FF_00FF00FF, 0x00FF00FE_00FF00FE, 0x70FF00FF_00FF00FF]
    prints = spark.createDataFrame([(n - (1 << 64) if n >> 63 else n,) for n in numbers], "print long")
    for bits in (0, 1, 2, 3):
        groups = []
        for crowd in (64, 0):  # pair by pair, then through shared points
            monkeypatch.setattr(simhash, "CROWD", crowd)
            pairs = simhash.links(prints, bits).select(F.col("print").alias("a"), F.col("other").alias("b"))
            groups.append(sorted(map(tuple, simhash.components(pairs).collect())))
        plain = {n: n for n in numbers}
        signed = lambda n: n - (1 << 64) if n >> 63 else n
        for _ in numbers:
            for a in numbers:
                for b in numbers:
                    if (a ^ b).bit_count() <= bits:
                        plain[a] = plain[b] = min(plain[a], plain[b], key=signed)
        want = sorted((signed(n), signed(r)) for n, r in plain.items() if n != r)
        assert groups == [want, want], bits


def test_different_texts_with_one_id_are_judged_separately(spark):
    # Made-up texts.
    river, market, school = "the river rose in the night over the lower road", "fresh bread and plums were sold at noon", "nine pupils drew maps of the old harbour"
    docs = spark.createDataFrame([(1, river), (5, river), (5, market), (5, market), (5, school), (6, school), (7, None)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, river), (5, market), (5, school), (7, "")]


def test_rare_languages_are_learnt_from_a_large_table(spark):
    # Made-up texts.
    rows = [(i, "the road to the harbour", "en") for i in range(3_000)] + [(i, "der Weg zum Hafen", "de") for i in range(3_000, 5_000)] + [(9_000, "tie satamaan", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit(docs, 100).names == ["de", "en", "fi"]
    sizes = {r["lang"]: r["count"] for r in language._sample(docs, 100).groupBy("lang").count().collect()}
    assert sizes["fi"] == 1 and 25 <= sizes["en"] <= 80 and 25 <= sizes["de"] <= 80
