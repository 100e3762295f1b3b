"""Results that must not depend on neighbours in a batch, on rare letters or on a table's size."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablelab.llm import toxicity
from tablelab.llm.batches import LEAST_SHARE, bounded_sample
from tablelab.llm.queries import VOCABULARY
from tablelab.llm.textstats import COUNTS, text_stats
from tablelab.llm.tokens import encoder, tokenizer_file


def test_every_letter_before_a_stop_and_a_comma():
    made = encoder(tokenizer_file(VOCABULARY))
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    for form in ("x{}.", "{}, next"):
        texts = [form.format(c) for c in letters]
        ids, starts = made.encode(pa.array(texts))
        want = [x.ids for x in made.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


def test_repeated_lines_are_counted_inside_each_text():
    made = random.Random(6)
    texts = [str(i) if i % 3 else "\n".join(made.choices("{}[]0123456789", k=made.randrange(1, 9))) for i in range(300)]
    for _ in range(5):
        made.shuffle(texts)
        found = text_stats(pa.array(texts))[0][:, COUNTS.index("n_dup_lines")]
        assert found.tolist() == [len(t.split("\n")) - len(set(t.split("\n"))) for t in texts]


def test_a_bounded_sample_holds_every_label(spark):
    rows = spark.range(2_000_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10_000 == 0, 1).when(F.col("id") % 4 == 0, 2).otherwise(0).alias("label"))
    sizes = {r.label: r["count"] for r in bounded_sample(rows, 1_000).groupBy("label").count().collect()}
    assert 0.5 * LEAST_SHARE * 1_000 < sizes[1] < 2 * LEAST_SHARE * 1_000
    assert 650 < sizes[0] < 850 and 170 < sizes[2] < 330
    assert bounded_sample(rows, 3_000_000).count() == 2_000_000


def test_toxic_texts_are_found_where_they_are_rare():
    made = random.Random(1)
    # Made-up texts; "grobbelish" stands for an insult.
    common = [f"word{i}" for i in range(400)]
    text = lambda toxic: " ".join(made.choices(common, k=60) + (["grobbelish"] * made.randrange(1, 4) if toxic else []))
    labels = np.array([i % 100 == 0 for i in range(5_000)], int)
    lexicon = toxicity.fit([text(y) for y in labels], labels)
    assert (lexicon.score([text(True) for _ in range(200)]) >= 0.5).mean() > 0.8
    assert (lexicon.score([text(False) for _ in range(200)]) >= 0.5).mean() < 0.02
