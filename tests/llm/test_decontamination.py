import random
from fractions import Fraction

import pytest
import regex

from tastemill.llm.decontamination import drop_contaminated, mark_contaminated
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support.meters import shuffle_meter


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_contamination(text, items):
    doc_shingles = shingles(text)
    overlaps = [
        Fraction(len(doc_shingles & item), len(item) or 1)
        for item in map(shingles, items)
    ]
    return [
        (i, pytest.approx(float(overlap)))
        for i, overlap in enumerate(overlaps)
        if 5 * overlap >= 4
    ]


def test_leaks_match_brute_force(spark, either_strategy):
    rng = random.Random(0)
    items = [
        prose(seed, n_words)
        for seed, n_words in enumerate([4, 5, 9, 14, 19, 20, 36, 70, 300])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(items),
        f"{prose(99, 60_000)} «{items[3].upper()}»",
    ]
    for item in items:
        words = item.split()
        for overlap in (0.6, 0.75, 0.8, 0.85, 0.9, 1):
            excerpt = " ".join(words[: round(4 + overlap * (len(words) - 4))])
            texts.append(
                f"{prose(rng.randrange(100, 10**6), rng.randrange(40))}\n{excerpt}."
            )
    items += [None, ""]

    marked_df = mark_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )

    actual = [
        [tuple(leak) for leak in row.leaks]
        for row in marked_df.orderBy("doc_id").collect()
    ]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    assert 20 < sum(map(bool, actual)) < len(texts) - 20


def test_shared_template_does_not_cause_join_explosion(spark):
    template = "which of the following statements about the passage above is most likely to be true"
    items = [f"{template} {prose(seed, 14)}" for seed in range(200)]
    texts = [*(f"{prose(1000 + seed, 30)} {template}" for seed in range(300)), items[7]]

    with shuffle_meter(spark) as shuffle_metrics:
        marked_df = mark_contaminated(
            make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
        )
        leaks = marked_df.selectExpr("doc_id", "inline(leaks)").collect()

    assert leaks == [(300, 7, 1.0)]
    assert shuffle_metrics["rows"] < len(items) * len(texts) / 4


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    item = prose(1, 30)
    null_id_item = prose(2, 30)
    clean_text = prose(3, 30)
    benchmark_df = make_benchmark_df(
        spark, [(7, item), (7, item), (None, null_id_item)]
    )
    rows = [
        (1, item),
        (1, item),
        (1, clean_text),
        (None, null_id_item),
        (None, clean_text),
        (None, clean_text),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "'mine' AS leaks", "*", "1 AS key", "2 AS words", "3 AS `a.b``c`"
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)

    assert clean_df.columns == docs_df.columns
    assert sorted(clean_df.collect(), key=str) == [
        ("mine", i, clean_text, 1, 2, 3) for i in (1, None, None)
    ]


def test_handles_empty_tables(spark):
    benchmark_df = make_benchmark_df(spark, [(1, prose(1, 30))])

    assert mark_contaminated(make_documents_df(spark, []), benchmark_df).collect() == []
    assert (
        drop_contaminated(
            make_documents_df(spark, [prose(1, 30)]), benchmark_df.limit(0)
        ).count()
        == 1
    )
