import re

from metatrail.operators import mentions
from metatrail.sources.schemas import ATTRIBUTES, TRANSFORMATIONS
from tests.support import (
    assert_rows,
    build_attribute_rows,
    get_executed_plan,
    create_df,
)


def test_partition_count_scales_with_step_word_count(spark, monkeypatch):
    monkeypatch.setattr(mentions, "WORDS_PER_TASK", 5)
    num_steps = spark.sparkContext.defaultParallelism + 3
    sql_attributes = [
        (1, "sql", "select a, a, b from narrow, wide", step_id)
        for step_id in range(num_steps)
    ]
    dropped_columns = [
        ("s", "narrow", "a"),
        *(("s", "wide", column) for column in "bcd"),
    ]
    references_df = mentions.find_column_references(
        create_df(spark, ATTRIBUTES, build_attribute_rows(*sql_attributes)),
        create_df(
            spark,
            "table_schema string, table_name string, column_name string",
            dropped_columns,
        ),
        create_df(spark, TRANSFORMATIONS, [(1, 5)]),
    )
    assert_rows(
        references_df,
        [("s", "narrow", "a", 1, num_steps, 5), ("s", "wide", "b", 1, num_steps, 5)],
    )
    assert set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(references_df))
    ) == {str(num_steps)}
