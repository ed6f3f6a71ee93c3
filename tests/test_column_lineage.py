"""Tests for column lineage, using synthetic transformations with known lineage."""

import random

import pytest

from metatrail.operators.column_lineage import trace_columns
from metatrail.sources.schemas import ATTRIBUTES, CATALOG, STEP_LINKS
from metatrail.sources.tables import SourceTables
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    build_attribute_rows,
    get_executed_plan,
    create_df,
    settings,
    stored_plans,
)

KNOWN_COLUMNS = [
    *(
        ("shop", "orders", column)
        for column in ("id", "total", "buyer_id", "Unit Price")
    ),
    *(("shop", "buyers", column) for column in ("id", "name")),
    *(("mart", "sales", column) for column in ("id", "total", "region")),
]


def query(sql):
    return [("sql", sql, 0)]


def rename(*pairs):
    codes = ("field_name", "field_rename")
    return [
        (code, name, nr)
        for nr, pair in enumerate(pairs)
        for code, name in zip(codes, pair)
    ]


def write(**fields):
    mappings = [
        (code, name, nr)
        for nr, pair in enumerate(fields.items())
        for code, name in zip(("column_name", "stream_name"), pair)
    ]
    return [("schema", "mart", 0), ("table", ' "Sales"', 0), *mappings]


def _generate_random_renames(seed):
    """Return steps that randomly permute and rename fields, along with the expected lineage."""
    rng = random.Random(seed)
    origins = {"id": "ID", "total": "TOTAL", "buyer_id": "BUYER_ID"}
    steps = [query("select id, total, buyer_id from shop.orders")]
    seen_names = set(origins)
    for _ in range(9):
        old_names = rng.sample(sorted(origins), 2)
        available_names = sorted(
            {*old_names, "a", "b", "id"} - (origins.keys() - set(old_names))
        )
        renames = dict(zip(old_names, rng.sample(available_names, 2)))
        steps.append(rename(*renames.items()))
        origins = {renames.get(name, name): origin for name, origin in origins.items()}
        seen_names |= origins.keys()
    names = ["a", "b", "id", "total", "buyer_id"]
    expected = {
        (
            (name.upper(), "column", "ORDERS", origins[name])
            if name in origins
            else (
                name.upper(),
                "renamed_away" if name in seen_names else "unresolved",
                None,
                None,
            )
        )
        for name in names
    }
    return [*steps, write(**{name: name for name in names})], expected


# Maps each case to its steps and expected (target column, origin, source table, source column).
CASES = {
    "aliases and joins": (
        [
            query(
                'SELECT o.id, b.name AS who FROM "shop"."orders" o LEFT JOIN buyers AS b ON 1=1'
            ),
            write(id="ID", region="who", total="nowhere"),
        ],
        {
            ("ID", "column", "ORDERS", "ID"),
            ("REGION", "column", "BUYERS", "NAME"),
            ("TOTAL", "unresolved", None, None),
        },
    ),
    "comments and literals": (
        [
            query(
                "/* select x, */ select o.id, -- o.total,\n ', from z' total from orders o"
            ),
            write(id="id", total="total"),
        ],
        {("ID", "column", "ORDERS", "ID"), ("TOTAL", "constant", None, None)},
    ),
    "expressions": (
        [
            query(
                'select coalesce(total, (o."Unit Price" * 2)) worth from orders o, buyers b'
            ),
            write(total="worth"),
        ],
        {
            ("TOTAL", "expression", "ORDERS", column)
            for column in ("TOTAL", "UNIT PRICE")
        },
    ),
    "the catalog places bare names": (
        [query("select name from orders join buyers on true"), write(region="name")],
        {("REGION", "column", "BUYERS", "NAME")},
    ),
    "subqueries": (
        [
            query(
                "with o as (from orders) select o.total, b.name from o join (from buyers) b"
            ),
            write(total="total", region="name"),
        ],
        {
            ("TOTAL", "column", "ORDERS", "TOTAL"),
            ("REGION", "column", "BUYERS", "NAME"),
        },
    ),
    "a name made inside a subquery is not taken for a column": (
        [query("select s.n from (select count(*) n from orders) s"), write(total="n")],
        {("TOTAL", "row_count", "ORDERS", None)},
    ),
    "a query among other statements, with a literal in dollar quotes": (
        [
            query(
                "set search_path = x; select total, $q$it's; id$q$ id from orders; commit"
            ),
            write(id="id", total="total"),
        ],
        {("ID", "constant", None, None), ("TOTAL", "column", "ORDERS", "TOTAL")},
    ),
    "union": (
        [
            query("select id from orders union all select id from buyers"),
            write(id=None),
        ],
        {("ID", "column", "ORDERS", "ID"), ("ID", "column", "BUYERS", "ID")},
    ),
    "an alias in a subquery, and brackets a hundred deep": (
        [
            query(
                f"select {'f(' * 100}id{')' * 100} a, s.id from (select total id from orders) s"
            ),
            write(id="id", total="a"),
        ],
        {
            ("ID", "column", "ORDERS", "TOTAL"),
            ("TOTAL", "expression", "ORDERS", "TOTAL"),
        },
    ),
    "inputs that disagree make a field ambiguous": (
        [
            *(query("select id, id a, total from orders"), rename(("a", "b"))),
            *(query("select id, id a from buyers"), query("select total from orders")),
            write(id="id", region="b", total="total"),
        ],
        {
            ("ID", "ambiguous", None, None),
            ("REGION", "column", "ORDERS", "ID"),
            ("TOTAL", "column", "ORDERS", "TOTAL"),
        },
    ),
    "star without mappings": (
        [query("select o.* from shop.orders o join shop.buyers b on true"), write()],
        {("ID", "star", "ORDERS", "ID"), ("TOTAL", "star", "ORDERS", "TOTAL")},
    ),
    "file": (
        [[("file_path", "/in/a.csv", 0), ("field_name", "id", 0)], write(id="id")],
        {("ID", "file", "/in/a.csv", "ID")},
    ),
    "a lookup adds only new fields": (
        [
            query("select id from orders"),
            [("lookup_schema", "shop", 0), ("lookup_table", "buyers", 0)],
            write(id="id", region="name"),
        ],
        {("ID", "column", "ORDERS", "ID"), ("REGION", "lookup", "BUYERS", "NAME")},
    ),
    "flows stay apart": (
        [
            *(query("select id from orders"), write(id="id"), write(total="id")),
            *(query("select id from buyers"), write(region="id")),
        ],
        {
            ("ID", "column", "ORDERS", "ID"),
            ("TOTAL", "column", "ORDERS", "ID"),
            ("REGION", "column", "BUYERS", "ID"),
        },
    ),
    "a later rename has no effect": (
        [query("select id from orders"), write(id="id"), rename(("id", "key"))],
        {("ID", "column", "ORDERS", "ID")},
    ),
    "long text": (
        [
            query("select " + "1 + 1, " * 5000 + "o.id from ${S}.orders o"),
            write(id="id"),
        ],
        {("ID", "column", "ORDERS", "ID")},
    ),
    # Intentionally malformed input.
    "invalid SQL": (
        [query("select ((( 'a from /*"), query(None), write(id="id")],
        {("ID", "unresolved", None, None)},
    ),
    **{
        f"shuffled renames {seed}": _generate_random_renames(seed) for seed in range(12)
    },
}


def _create_attributes_df(spark, transformations):
    """Build the attributes DataFrame, with step IDs 0, 10, 20, ... in each transformation."""
    rows = build_attribute_rows(
        *(
            (transformation_id, code, value, 10 * step_index, nr)
            for transformation_id, steps in enumerate(transformations)
            for step_index, step in enumerate(steps)
            for code, value, nr in step
        ),
        (None, "table", "sales"),
    )
    return create_df(spark, ATTRIBUTES, rows + rows[::3])


@pytest.fixture(scope="module")
def traced(spark):
    attributes_df = _create_attributes_df(spark, (steps for steps, _ in CASES.values()))
    return trace_columns(
        attributes_df, create_df(spark, CATALOG, KNOWN_COLUMNS)
    ).collect()


def _filter_by_case(lineage_rows, name):
    return [
        row for row in lineage_rows if row.id_transformation == list(CASES).index(name)
    ]


@pytest.mark.parametrize("name", CASES)
def test_lineage_matches_expected(traced, name):
    rows = _filter_by_case(traced, name)
    actual = [
        (r.target_column, r.origin, r.source_table, r.source_column) for r in rows
    ]
    assert set(actual) == CASES[name][1]
    assert len(actual) == len(set(actual))


def test_populates_schemas_and_in_catalog_flag(traced):
    rows = {
        row.target_column: row for row in _filter_by_case(traced, "aliases and joins")
    }
    assert {(row.target_schema, row.target_table) for row in rows.values()} == {
        ("MART", "SALES")
    }
    assert [rows[name].source_schema for name in ("ID", "REGION")] == ["SHOP", None]
    assert [rows[name].in_catalog for name in ("ID", "REGION", "TOTAL")] == [
        True,
        True,
        False,
    ]
    assert [row.in_catalog for row in _filter_by_case(traced, "long text")] == [False]
    assert max(row.renames for row in traced) > 4


def test_large_transformation_uses_skew_joins_and_returns_one_row_per_output(spark):
    inputs = 2000 * [query("select id from orders")]
    outputs = 2000 * [write(id="key")]
    steps = [*inputs, rename(("id", "key")), *outputs]
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_conf):
        lineage_df = trace_columns(
            _create_attributes_df(spark, [steps]),
            create_df(spark, CATALOG, KNOWN_COLUMNS),
        )
        joins = [
            line
            for line in get_executed_plan(lineage_df).splitlines()
            if "LeftOuter" in line
        ]
        assert len(joins) == 3 and all("skew=true" in join for join in joins)
        assert_rows(
            lineage_df.select("source_table", "source_column"),
            2000 * [("ORDERS", "ID")],
        )


def test_scans_attributes_once(spark, awkward_source):
    with stored_plans() as plans:
        lineage_df = trace_columns(
            SourceTables(spark, awkward_source).attributes,
            create_df(spark, CATALOG, []),
        )
    plans.append(get_executed_plan(lineage_df))
    assert "".join(plans).count("FileScan parquet [id_step_attribute") == 1
