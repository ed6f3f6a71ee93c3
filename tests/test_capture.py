"""Tests for detecting schema changes between catalogs and generating migration DDL."""

import pytest
from metatrail.operators.ddl import build_plain_ddl
from metatrail.operators.upgrades import build_upgrade_statements
from metatrail.sources.output import read_table
from metatrail.sources.schemas import CATALOG
from tests.support import assert_rows, at, create_df


def test_generates_ddl_for_each_schema_change_type(spark):
    before = [
        ("S", "gone", "c", 1, None),
        ("S", "moved", "c", 1, "date"),
        ("S", "t", "dropped", 1, "date"),
        ("S", "t", "retyped", 2, "integer", None, "NO", 32, 0, "0"),
        ("S", "t", "unknown", 3, "date"),
        ("S", "t", "same", 4, None),
    ]
    after = [
        ("S", "moved", "c", 2, "date"),
        ("S", "t", "retyped", 2, "numeric", None, "YES", 9, 2, "0"),
        ("S", "t", "unknown", 3, None, None, "NO"),
        ("S", "t", "same", 4, None),
        ("S", "t", 'a"b', 5, "character", 3),
        ("s", "t", "c", 1, "date", None, "NO"),
        ("s", "untyped", "c", 1, None),
    ]
    alter_statement = (
        'ALTER TABLE "S"."t" DROP COLUMN "dropped", ALTER COLUMN "retyped" DROP DEFAULT, '
        'ALTER COLUMN "retyped" TYPE numeric(9,2), ALTER COLUMN "retyped" SET DEFAULT 0, '
        'ALTER COLUMN "retyped" DROP NOT NULL, ALTER COLUMN "unknown" SET NOT NULL, '
        'ADD COLUMN "a""b" character(3);'
    )
    assert_rows(
        build_upgrade_statements(
            create_df(spark, CATALOG, before), create_df(spark, CATALOG, after)
        ),
        [
            ("S", "gone", "dropped", 0, 'DROP TABLE "S"."gone";'),
            ("S", "t", "changed", 1, alter_statement),
            ("s", "t", "created", 0, 'CREATE TABLE "s"."t" ("c" date NOT NULL);'),
            ("s", "untyped", "created", 1, None),
        ],
    )
