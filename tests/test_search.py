import random

import pyarrow.parquet as pq
import pytest

from metatrail.operators import search, substrings, terms
from metatrail.plans import search as jobs
from metatrail.plans import search_sql
from metatrail.sources.output import read_table
from metatrail.sources.schemas import ATTRIBUTES, SEARCH_TERMS, TRANSFORMATIONS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    build_attribute_rows,
    get_executed_plan,
    get_file_mtimes,
    create_df,
    list_published_files,
    read_published_report,
    run_sql,
    settings,
    read_source_rows,
    write_source,
)


def _create_attributes_df(spark, *values):
    return create_df(
        spark,
        ATTRIBUTES,
        build_attribute_rows(*((1, "sql", value) for value in values)),
    )


def _search_values(spark, values, term, mode):
    hits_df = search.search(
        _create_attributes_df(spark, *values),
        create_df(spark, TRANSFORMATIONS, []),
        term,
        mode,
    )
    return {row.value_str for row in hits_df.collect()}


def test_search_deduplicates_hits_keeps_orphans_and_sorts_nulls_last(spark):
    expected = [
        (1, "sql", "ORDERS", 10),
        (1, "sql", "orders ｚ", 10),
        (1, "sql", "orders 🚚", 10),
        (1, None, "my Orders", 10),
        (2, "table", "orders", None),
        (9, "table", "orders", None),
        (None, "note", "reorders", None),
    ]
    rows = [row[:3] for row in reversed(expected)] * 2 + [
        (1, "sql", None),
        (1, "sql", "order"),
    ]
    attributes_df = create_df(spark, ATTRIBUTES, build_attribute_rows(*rows))
    transformations_df = create_df(spark, TRANSFORMATIONS, [(1, 10), (2, None)])
    with settings(spark, LARGE_DATA_CONF):
        assert (
            search.search(attributes_df, transformations_df, "Orders").collect()
            == expected
        )


@pytest.mark.parametrize(
    ("term", "mode", "matching", "others"),
    [
        ("a_b", "contains", ["xA_By"], ["axb"]),
        ("5%", "contains", ["15%"], ["50"]),
        ("straße", "contains", ["STRASSE", "Straße"], ["strase"]),
        ("été", "equals", ["ÉTÉ"], ["ete", "été ", "s.été"]),
        ("a_b%c", "wildcard", ["a🚚bc", "A\nB\n\nC"], ["abc", "axbcd", "axbc\n"]),
        ("%\\_.", "wildcard", ["c:\\x."], ["c:_.", "c:\\xy"]),
        ("%", "wildcard", ["", "x"], [None]),
    ],
)
def test_search_modes(spark, term, mode, matching, others):
    assert _search_values(spark, matching + others, term, mode) == set(matching)


@pytest.mark.parametrize(("term", "mode"), [("", "contains"), ("x", "regex")])
def test_invalid_parameters_are_rejected(spark, term, mode):
    with pytest.raises(ValueError):
        _search_values(spark, [], term, mode)


def test_search_prunes_columns_and_filters_before_join(spark, sample_source):
    plan = get_executed_plan(jobs.attribute_search(spark, sample_source))
    assert "struct<id_transformation:bigint,code:string,value_str:string>" in plan
    assert plan.index("Join") < plan.index("Filter (isnotnull(value_str")


def test_fuzzy_search_allows_term_shorter_than_max_edit_distance(spark):
    transformations_df = create_df(spark, TRANSFORMATIONS, [])
    hits_df = search.fuzzy_search(
        _create_attributes_df(spark, "x abc abcd"), transformations_df, "a", 2
    )
    assert_rows(hits_df.select("word", "distance"), [("X", 1), ("ABC", 2)])


def test_rename_table_treats_both_names_as_literals(spark):
    renamed_df = search.rename_table(
        _create_attributes_df(spark, "A.b a.b,aXb a.bc", None), "a.b", "1$2\\"
    )
    assert_rows(
        renamed_df.select("value_str", "replacements"),
        [("1$2\\ 1$2\\,aXb a.bc", 2), (None, 0)],
    )


def test_rename_rewrite_copies_all_rows_and_replaces_all_references(
    spark, awkward_source, tmp_path
):
    original_mtimes = get_file_mtimes(awkward_source)
    changes = jobs.table_rename_rewrite(
        spark, awkward_source, output=tmp_path
    ).collect()
    new_values = {row.id_step_attribute: row.new_value for row in changes}
    expected = read_source_rows(awkward_source, ATTRIBUTES)
    for row in expected:
        row["value_str"] = new_values.get(row["id_step_attribute"], row["value_str"])
    rewritten_df = read_table(spark, tmp_path / "attributes")
    assert_rows(rewritten_df, [row.values() for row in expected])
    assert (
        search.rename_table(rewritten_df, "DEPOTWAYBILLROWS", "x")
        .filter("replacements > 0")
        .isEmpty()
    )
    assert get_file_mtimes(awkward_source) == original_mtimes


def test_report_files_are_globally_sorted_by_row_number(spark, sample_source, tmp_path):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "13"}):
        jobs.attribute_report_sorted(spark, sample_source, output=tmp_path)
    files = list_published_files(spark, tmp_path / "report")
    written_rows = [
        tuple(row.values()) for path in files for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) == 13
    assert (
        written_rows
        == run_sql(sample_source, f"{search_sql.ATTRIBUTE_REPORT_SORTED} ORDER BY 1")[1]
    )


def test_word_lookup_reads_only_latest_index_version(spark, tmp_path):
    for name, value in [("old", "orders"), ("new", "orders, ORDERS 12")]:
        source = write_source(
            tmp_path / name, r_step_attribute=build_attribute_rows((1, "sql", value))
        )
        jobs.attribute_word_index(spark, source, output=tmp_path / "out")
    hits_df = jobs.word_lookup(spark, tmp_path / "out", word="Orders")
    assert_rows(hits_df, [("ORDERS", 1, 1, 2)])
    assert all("/out/index/v000002/" in path for path in hits_df.inputFiles())
    assert "EqualTo(word,ORDERS)" in get_executed_plan(hits_df)


def test_invalid_terms_are_reported(spark, tmp_path):
    rows = [
        (1, "a", "equals"),
        (2, "", "contains"),
        (3, None, None),
        (4, "a", "like"),
        (5, "a"),
    ]
    source = write_source(tmp_path / "in", search_terms=rows)
    jobs.attribute_search_batch(spark, source, output=tmp_path)
    assert_rows(
        read_table(spark, tmp_path / "invalid_terms").select("term_id", "problem"),
        [
            (2, "empty_term"),
            (3, "empty_term"),
            (4, "unknown_mode"),
            (5, "unknown_mode"),
        ],
    )
    assert read_published_report(spark, tmp_path / "invalid_terms") == {"terms": 4}


@pytest.fixture(params=["broadcast", "joined"])
def either_strategy(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(substrings, "MAX_BROADCAST_CHARACTERS", 0)
    return request.param


def test_substring_finder_matches_brute_force(spark, either_strategy):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aAbß]\\\n🚚", k=rng.randrange(60))) for _ in range(150)
    ]
    needles = (
        [text[5 : 5 + rng.randrange(30)] for text in texts] + texts[:10] + ["none"]
    )
    finder = substrings.SubstringFinder(
        create_df(spark, "needle string", zip([*needles, None]))
    )
    assert finder.is_broadcast == (either_strategy == "broadcast")
    expected = [
        (text, needle, needle == text.upper())
        for text in texts * 2
        for needle in set(map(str.upper, needles))
        if needle and needle in text.upper()
    ]
    texts_df = create_df(spark, "text string", zip([*texts, *texts, None]))
    assert_rows(finder.find(texts_df, "text"), expected)


def test_term_matching_uses_full_unicode_uppercasing(spark, either_strategy):
    terms_df = create_df(
        spark, SEARCH_TERMS, [(1, "maß", "equals"), (2, "ASS", "contains")]
    )
    transformations_df = create_df(spark, TRANSFORMATIONS, [])
    hits_df = terms.find_term_hits(
        _create_attributes_df(spark, "MASS", "Maße"), transformations_df, terms_df
    )
    assert_rows(
        hits_df.select("term_id", "value_str"), [(1, "MASS"), (2, "MASS"), (2, "Maße")]
    )


@pytest.mark.parametrize("name", ["attribute_search_batch", "listed_table_usage"])
def test_results_match_sql_when_broadcast_limit_is_exceeded(
    spark, sample_source, monkeypatch, name
):
    monkeypatch.setattr(substrings, "MAX_BROADCAST_CHARACTERS", 0)
    result_df = getattr(jobs, name)(spark, sample_source)
    assert_matches_sql(result_df, sample_source, getattr(search_sql, name.upper()))
