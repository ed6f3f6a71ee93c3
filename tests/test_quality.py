import re
from collections import Counter

from metatrail.plans import quality, usage
from metatrail.sources.output import read_table
from metatrail.sources.schemas import ATTRIBUTES
from metatrail.sources.tables import SourceTables
from tests.support import (
    assert_rows,
    build_attribute_rows,
    read_published_report,
    count_rows,
    read_source_rows,
    write_source,
)


def test_every_catalog_row_is_either_clean_or_quarantined(
    spark, awkward_source, tmp_path
):
    findings_df = quality.catalog_validation(spark, awkward_source, output=tmp_path)
    clean = count_rows(read_table(spark, tmp_path / "clean"))
    quarantined = count_rows(read_table(spark, tmp_path / "quarantine").drop("rules"))
    assert clean and clean + quarantined == count_rows(
        SourceTables(spark, awkward_source).catalog
    )
    counts_by_rule = Counter(row.rule for row in findings_df.collect())
    assert read_published_report(spark, tmp_path / "quarantine") == counts_by_rule


def test_integrity_report_counts_every_rule(spark, awkward_source, tmp_path):
    findings_df = quality.repository_integrity_check(
        spark, awkward_source, output=tmp_path
    )
    report = read_published_report(spark, tmp_path / "findings")
    assert len(report) == 9
    assert Counter(report) == Counter(row.rule for row in findings_df.collect())


def test_script_effects_skip_comments_literals_and_non_modifying_statements(
    spark, tmp_path
):
    script = """
        -- drop table orders;
        TRUNCATE TABLE "s"."Orders"; truncate orders;
        insert into log select '; delete from orders' from orders for update;
        /* update orders */ drop table if exists s.old;
        create index i on orders (id); analyze orders; update only orders set id = 1
    """
    rows = [
        (1, "script", script),
        (1, "script"),
        (2, "note", script),
        (None, "script", script),
    ]
    source = write_source(
        tmp_path,
        r_step_attribute=build_attribute_rows(*rows) * 2,
        r_transformation=[(1, 5)],
        catalog_columns=[("s", "orders", "id", 1)],
    )
    assert_rows(
        usage.script_table_effects(spark, source),
        [
            ("ORDERS", "truncate", 1, True, 5),
            ("ORDERS", "update", 1, True, 5),
            ("LOG", "insert", 1, False, 5),
            ("OLD", "drop", 1, False, 5),
        ],
    )


def test_script_effects_cover_lists_blocks_and_variables(spark, tmp_path):
    expected = {
        'TRUNCATE TABLE a, only s.b *, "c, d" cascade': "truncate A|truncate B|truncate C, D",
        "DROP TABLE IF EXISTS a, b cascade": "drop A|drop B",
        "WITH x AS (delete from b returning *) INSERT INTO a from x": "delete B|insert A",
        "insert into a values (1) on conflict do update set id = 2": "insert A",
        "CREATE UNLOGGED TABLE a (id int)": "create A",
        "alter table if exists only b add x int": "alter B",
        "COPY a (id, name) FROM '/in'; copy b to '/out'": "copy A",
        "SELECT * INTO TEMP a from b": "create A",
        "DO $$ BEGIN TRUNCATE a; END $$": "truncate A",
        "INSERT INTO a VALUES ($$it's done$$); TRUNCATE b; INSERT INTO a VALUES ('x')": (
            "insert A|truncate B"
        ),
        "COMMENT ON TABLE a IS $$never drop table b$$; drop table ${C}${D}": "drop ${C}${D}",
        "do $x$ -- it's\n raise $$drop table a'$$; truncate b $x$; drop table c; do $x$ end $x$": (
            "truncate B|drop C"
        ),
        "create function f() as $$ truncate a $$; do language sql $$ truncate b $$": "truncate B",
        "do $body$ begin select 1 into n; update b t set x = n; end $body$": "update B",
        "TRUNCATE stg_${ENV}; grant truncate on b to c": "truncate STG_${ENV}",
        'merge into a using "truncate b" on true when matched then update set x = 1': "merge A",
        r"update a set x = E'it\'s'; truncate b; select date'\'; drop table c; select ''": (
            "update A|truncate B|drop C"
        ),
        "insert into table a from c; insert overwrite b from c": "insert A|insert B|truncate B",
        "insert ignore into a values (1); replace into b values (1)": "insert A|merge B",
        "create materialized view a as from c; drop materialized view b": "create A|drop B",
        "refresh materialized view concurrently a": "refresh A",
    }
    scripts = build_attribute_rows(
        *((trans_id, "script", text) for trans_id, text in enumerate(expected))
    )
    effects_df = usage.script_table_effects(
        spark, write_source(tmp_path, r_step_attribute=scripts)
    )
    assert_rows(
        effects_df.select("id_transformation", "effect", "table_name"),
        [
            (trans_id, *effect.split(" ", 1))
            for trans_id, expected_effects in enumerate(expected.values())
            for effect in expected_effects.split("|")
        ],
    )


def test_script_effects_match_brute_force_on_sample_tables(spark, sample_source):
    truncate_delete_pattern = re.compile(
        r'\s*(truncate|delete) \w+ (?:(?:"[^"]*"|\w+)\.)?("[^"]*"|\w+)', re.I
    )
    expected = {
        (match[2].strip('"').upper(), match[1].lower(), row["id_transformation"])
        for row in read_source_rows(sample_source, ATTRIBUTES)
        if row["code"] == "script"
        and row["value_str"]
        and row["id_transformation"] is not None
        for statement in row["value_str"].split(";")
        if (match := truncate_delete_pattern.match(statement))
    }
    effects_df = usage.script_table_effects(spark, sample_source)
    assert len(expected) > 20
    assert_rows(
        effects_df.filter("effect IN ('truncate', 'delete')")[effects_df.columns[:3]],
        expected,
    )


def test_query_templates_normalize_literals_comments_case_and_whitespace(
    spark, tmp_path
):
    queries = [
        (1, "select a from t where b in (1, 'it''s', 23) -- first"),
        (1, "SELECT a\r\nFROM/* x */t WHERE b IN (7)"),
        (None, "SELECT a\r\nFROM/* x */t WHERE b IN (7)"),
        (2, """maß1 "? , ?""--" 1.5e3,٣\xa0'open -- """),
        (3, "/* never closed"),
        (3, None),
    ]
    rows = build_attribute_rows(
        *((trans_id, "sql", text) for trans_id, text in queries), (1, "note", "x")
    )
    source = write_source(
        tmp_path, r_step_attribute=rows[1:] * 2, r_flow_attribute=rows[:1]
    )
    assert_rows(
        usage.sql_query_templates(spark, source),
        [
            ("SELECT A FROM T WHERE B IN ( ? )", 3, 1, 2, 1),
            ('MASS1 "? , ?""--" ? . 5E3 , ٣ \xa0 ?', 1, 4, 1, 1),
        ],
    )
