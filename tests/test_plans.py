"""Check physical plan properties that only matter on large inputs."""

import pytest

from metatrail.operators import ddl
from metatrail.plans import folders, quality, search, usage
from metatrail.sources.tables import SourceTables
from tests.support import LARGE_DATA_CONF, get_executed_plan, settings


@pytest.mark.parametrize(
    "job",
    [
        search.attribute_search,
        search.attribute_search_fuzzy,
        search.search_term_summary,
        search.listed_table_usage,
        folders.search_then_path,
        usage.output_table_writers,
        usage.unreferenced_tables,
        quality.broken_output_targets,
    ],
)
def test_plan_scans_attributes_once_and_avoids_unscalable_operators(
    spark, sample_source, job
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(job(spark, sample_source))
    assert (
        sum("FileScan" in line and "value_str" in line for line in plan.splitlines())
        == 1
    )
    for operator in ("Cartesian", "NestedLoop", "SinglePartition", "BatchEvalPython"):
        assert operator not in plan


def test_export_pushes_down_schema_filter_and_prunes_catalog_columns(
    spark, sample_source
):
    tables = SourceTables(spark, sample_source)
    plan = get_executed_plan(
        ddl.build_ddl_for_tables(tables.catalog, tables.export_list, "DWH_CORE")
    )
    assert "EqualTo(table_schema,DWH_CORE)" in plan
    assert "column_default" not in plan


def test_signature_join_is_repartitioned_and_not_broadcast(spark, sample_source):
    plan = get_executed_plan(quality.missing_table_suggestions(spark, sample_source))
    (join_line,) = (
        line for line in plan.splitlines() if "Join" in line and "signature" in line
    )
    assert "SortMergeJoin" in join_line
    assert plan.count("REPARTITION_BY_NUM") == 2
