import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metatrail.llm import jobs
from metatrail.llm.corpus import DOCUMENTS, document_key, read_documents
from metatrail.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.support import (
    collect_by_id,
    read_column_by_id,
    documents,
    edge_case_documents,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    get_executed_plan,
    create_df,
    settings,
)


def create_weights_df(spark, **weights):
    return create_df(spark, "source string, weight int", list(weights.items()))


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        total_weight = sum(weights[source] for source in uncapped_sources)
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | shares
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def test_every_source_is_within_half_a_document_of_target(spark, sample_source):
    texts, sources = (
        read_column_by_id(sample_source, DOCUMENTS, name) for name in ("text", "source")
    )
    with settings(spark, LARGE_DATA_CONF):
        mix = collect_by_id(jobs.source_mix(spark, sample_source))
    assert {doc_id: row.size for doc_id, row in mix.items()} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    rows_by_source = defaultdict(list)
    for doc_id, row in mix.items():
        rows_by_source[sources[doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        rows, epochs = rows_by_source[source], int(target // sizes[source])
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", "en", source) for source in ["b", None, "B", "é", "a", "b"]]
    )
    with settings(spark, LARGE_DATA_CONF):
        weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
        assert_rows(weights_df, [("B", 3), ("a", 1), ("b", 2), ("é", 3), (None, 1)])


def test_redistributes_excess_budget_from_capped_sources(spark):
    counts = {"tiny": 1, "small": 10, "large": 89, "unlisted": 20}
    rows = [
        (n, "one word each", "en", s)
        for s, count in counts.items()
        for n in range(count)
    ]
    config = MixConfig(
        create_weights_df(spark, tiny=10, small=1, large=1), 1.0, 2, size=F.lit(1)
    )
    totals_df = (
        plan_mix(documents(spark, rows), config)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert_rows(
        totals_df,
        [("tiny", 2, 2), ("small", 20, 20), ("large", 98, 98), ("unlisted", 0, 0)],
    )


def test_sampling_is_proportional_to_quality_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, "word", "en", "web") for doc_id in range(9000)]
    )
    quality = F.lit([4.0, 1.0, 0.0])[(F.col("doc_id") % 3).cast("int")]
    config = MixConfig(create_weights_df(spark, web=1), budget=0.05, quality=quality)
    sampled = collect_by_id(mix_documents(docs_df, config))
    tier_counts = Counter(doc_id % 3 for doc_id in sampled)
    assert (
        len(sampled) == 450
        and tier_counts[2] == 0
        and 3 < tier_counts[0] / tier_counts[1] < 5
    )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_by_id(mix_documents(docs_df.repartition(5), config)) == sampled


def test_sampling_matches_sorting_each_source_by_exponential_keys(spark):
    docs_df = documents(
        spark, [(n, "word " * (n % 11), "en", "ab"[n % 3 > 0]) for n in range(600)]
    )
    config = MixConfig(
        create_weights_df(spark, a=1, b=1),
        1.1,
        2,
        quality=F.col("doc_id") % 5 + 1,
        seed=3,
    )
    hashes = dict(
        docs_df.select("doc_id", F.xxhash64(F.lit(3), document_key())).collect()
    )
    uniform = {
        n: ((doc_hash % 2**64 >> 11) + 1) / 2**53 for n, doc_hash in hashes.items()
    }
    sort_keys = {n: -math.log(uniform[n]) / (n % 5 + 1) for n in uniform}
    target = 0.55 * sum(n % 11 for n in sort_keys)
    expected = []
    for doc_ids in (range(0, 600, 3), [n for n in sort_keys if n % 3]):
        epochs, remaining = divmod(target, sum(n % 11 for n in doc_ids))
        for n in sorted(doc_ids, key=sort_keys.get):
            expected.append((n, epochs + (n % 11 / 2 < remaining)))
            remaining -= n % 11
    with settings(spark, LARGE_DATA_CONF):
        assert_rows(plan_mix(docs_df, config).select("doc_id", "copies"), expected)


def test_mix_shuffles_texts_once(spark, sample_source):
    docs_df = read_documents(spark, sample_source)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            mix_documents(docs_df, MixConfig(assign_cyclic_weights(docs_df, [1])))
        )
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    docs_df = edge_case_documents(spark)
    config = MixConfig(assign_cyclic_weights(docs_df, [1]), budget=2, max_epochs=2)
    # The null source has no words, so its rows are not sampled.
    assert_rows(
        mix_documents(docs_df, config),
        2 * docs_df.filter("source IS NOT NULL").collect(),
    )
    sizes = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 200_000),
        (5, 4),
        (5, 4),
        (6, 4),
        (6, 5),
        (None, 5),
    ]
    expected = [(doc_id, size, 2 * size) for doc_id, size in [*sizes, (None, 0)]]
    assert_rows(plan_mix(docs_df, config).select("doc_id", "size", "taken"), expected)
