"""A small synthetic source dataset made up mostly of edge cases.

Values are drawn from small pools, so nulls, duplicates, ties, case collisions and cycles often co-occur.
"""

import random

from tests.support import at, write_source

SCHEMAS = ["DWH_CORE", "DWH_STAGE", "dwh_core", "склад 2/a=b", ""]
TABLES = [
    *(
        "DepotWaybillRows",
        "depotwaybillrows",
        "stg_depotwaybillrows",
        "depot_waybill_rows",
    ),
    *("été", "ÉTÉ", "склад", "two words", 'a"b`c', "9lives", "", "untyped", "𝐀rchive"),
    *(f"t{i}" for i in range(24)),
]
COLUMNS = [
    "id",
    "ID",
    "name",
    "amount",
    "é",
    "a b",
    'q"`',
    "",
    "1st",
    "t3",
    "🚚",
    "ｚ",
    "x\n",
]
TYPES = [
    None,
    "",
    "text",
    "bigint",
    "numeric",
    "character varying",
    "ARRAY",
    "USER-DEFINED",
]
FLAGS = ["YES", "NO", "NO", None, "no"]
FOLDER_NAMES = ["logistics", "Logistics", "a", "A", "", " b ", "c/d", "папка", None]
TEXTS = [
    *(
        None,
        "",
        " ",
        "Y",
        "N",
        "y",
        "007",
        "٣",
        "50%_*\\",
        "${TARGET}",
        "🚚",
        "ｚ",
        "a.",
        '"',
    ),
    *("DEPOTWAYBILLROWS", " depotwaybillrows ", '"DWH_CORE"."DepotWaybillRows"'),
    *("DepotWaybillRow", "depotwyabillrows", "dépotwaybillrows", "xxdepotwaybillrowsx"),
    *(
        "depot🚚waybill\nrows",
        "depot\nwaybillrows",
        "𝐀depotwaybillrows depotwaybillrows𝐀",
    ),
    "depotwaybillrows,DEPOTWAYBILLROWS\r\n\r\n-- depotwaybillrows\r\r\ndepotwaybillrows\r",
    "1, " * 20_000 + "DepotWaybillRows t7",
]
ID_TEXTS = [
    *(
        None,
        "",
        " ",
        "+",
        "3129",
        " 3129 ",
        "+3129",
        "0003129",
        "-5",
        "3129\n",
        "\t3129",
        "3129.0",
    ),
    *(
        "3 129",
        "٣",
        "1e3",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
]
TRANSFORMATION_IDS = [3129, -5, 0, *range(1, 40)]


def write_edge_case_source(output_dir, seed):
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    return write_source(
        output_dir,
        r_directory=_generate_directories(rng),
        r_transformation=[
            (
                transformation_id,
                _random_folder_id(rng),
                rng.choice(FOLDER_NAMES),
                rng.choice([None, _random_timestamp(rng)]),
            )
            for transformation_id in [*TRANSFORMATION_IDS[:-4], *range(100, 104)]
        ],
        r_step_attribute=_with_duplicates(rng, _generate_attributes(rng)),
        catalog_columns=catalog,
        export_list=zip([*TABLES[:20], *TABLES[:3], "T1", " t2", "ete", "nowhere"]),
        search_terms=[
            (
                term_id,
                term,
                rng.choice(["contains", "contains", "equals", "Equals", None]),
            )
            for term_id, term in enumerate((TEXTS[:-1] + TABLES[:16]) * 2)
        ],
        path_requests=_with_duplicates(
            rng,
            [
                (request_id, _random_timestamp(rng), text)
                for request_id, text in enumerate(
                    ID_TEXTS * 2 + [str(id_) for id_ in TRANSFORMATION_IDS]
                )
            ],
        ),
        column_changes=_with_duplicates(rng, _generate_column_changes(rng, catalog)),
        directory_changes=_with_duplicates(
            rng,
            [
                (
                    change_id,
                    _random_timestamp(rng),
                    rng.choice(["upsert", "upsert", "delete", "DELETE"]),
                )
                + (rng.randrange(30), _random_folder_id(rng), rng.choice(FOLDER_NAMES))
                for change_id in range(25)
            ],
        ),
        r_flow_attribute=_with_duplicates(rng, _generate_flow_attributes(rng)),
        r_step_link=_with_duplicates(rng, _generate_links(rng)),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    """Return a timestamp around midnight. Values are often equal or roughly 30 minutes apart."""
    return at(
        30 * rng.randrange(-6, 6) + rng.choice([0, 0, 1, 2]),
        microseconds=rng.randrange(2),
    )


def _random_folder_id(rng):
    return rng.choice([None, 0, 999, *range(1, 60)])


def _generate_directories(rng):
    parents = {1: 0, 2: None, 3: 999, 4: 0, 5: 5, 6: 7, 7: 8, 8: 6}
    parents |= {child: rng.randrange(1, child) for child in range(9, 40)}
    parents |= {child: child - 1 for child in range(40, 60)}
    return [
        (child, parent, "logistics" if child < 4 else rng.choice(FOLDER_NAMES))
        for child, parent in parents.items()
    ]


def _random_column_definition(rng):
    return (
        rng.randrange(-1, 9),
        rng.choice(TYPES),
        rng.choice([None, None, 0, 20]),
        rng.choice(FLAGS),
        rng.choice([None, 0, 10, 38, 39]),
        rng.choice([None, -1, 0, 10, 11]),
        rng.choice([None, None, "", "'a '"]),
    )


def _generate_catalog(rng):
    rows = []
    for table in TABLES:
        template = {
            name: _random_column_definition(rng)
            for name in rng.sample(COLUMNS, rng.randrange(1, 11))
        }
        for schema in rng.sample(SCHEMAS, rng.randrange(2, 6)):
            overrides = {
                rng.choice(COLUMNS): _random_column_definition(rng)
                for _ in range(rng.randrange(3))
            }
            for name, definition in (template | overrides).items():
                if table == "untyped":
                    definition = definition[:1]
                rows.append((schema, table, name, *definition))
    return rows


def _generate_column_changes(rng, catalog):
    keys = [row[:3] for row in rng.sample(catalog, 25)] + [
        ("new", "table", "a"),
        ("new", "t", "a"),
    ]
    changes = [
        (
            _random_timestamp(rng),
            rng.choice(["add", "alter", "drop", "drop", "DROP"]),
            *rng.choice(keys),
        )
        + rng.choice([_random_column_definition(rng), (1, "text"), (1, None)])
        for _ in range(300)
    ]
    changes += [(at(999), "drop", *row[:4]) for row in catalog if row[1] == "t3"]
    return [(change_id, *change) for change_id, change in enumerate(changes)]


def _generate_settings(rng):
    """Generate one transformation's settings as ``(step, nr, code, value_num, value_str)`` tuples."""
    from_clause = " join ".join(rng.choices(TABLES, k=rng.randrange(3)))
    target = rng.choice(["{}", "{}", "{}", 'x."{}"', " {} ", "${{{}}}"]).format(
        rng.choice(TABLES)
    )
    values = [
        (1, "sql", f"select {', '.join(rng.sample(COLUMNS, 4))} from {from_clause}"),
        (1, "connection", rng.choice(["north", "south", None])),
        (2, "lookup_table", rng.choice(TABLES + TEXTS)),
        (3, "table", target),
        (3, "truncate", rng.choice(["Y", "Y", "N", "y", None])),
        *(
            (3, "schema", name)
            for name in rng.sample([*SCHEMAS, None, "${S}"], rng.randrange(3))
        ),
        *(
            (3, "column_name", name)
            for name in rng.choices([*COLUMNS, None], k=rng.randrange(6))
        ),
    ]
    codes = [
        None,
        "",
        "note",
        "table",
        "Table",
        "truncate",
        "commit_size",
        "connection",
    ]
    values += [
        (rng.choice([None, 1, 3]), rng.choice(codes), rng.choice(TEXTS))
        for _ in range(5)
    ]
    numbers = [None, 0, 1]
    return [
        (step, rng.choice(numbers), code, rng.choice(numbers), v)
        for step, code, v in values
    ]


def _generate_attributes(rng):
    settings_by_id = {
        id_: _generate_settings(rng) for id_ in [None, *TRANSFORMATION_IDS]
    }
    settings_by_id[3129] += [
        setting for _ in range(2) for setting in _generate_settings(rng)
    ]
    settings_by_id |= {
        100: settings_by_id[1],
        101: settings_by_id[1],
        102: settings_by_id[1][1:],
        104: settings_by_id[2],
    }
    rows = [
        (id_, *setting)
        for id_, settings in settings_by_id.items()
        for setting in settings
    ]
    rows = _with_duplicates(rng, rows)
    return [
        (
            attribute_id,
            *row,
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        )
        for attribute_id, row in enumerate(rows)
    ]


def _generate_flow_attributes(rng):
    def random_join_sql():
        left_table, right_table, join_key = *rng.sample(TABLES, 2), rng.choice(
            COLUMNS[:5]
        )
        filler = rng.choice(["", "", " as", " /* x */", " 'open", " -- x\n"])
        return f'select a.id from s."{left_table}" a join {right_table}{filler} b on a.id = b.{join_key}'

    rows = [
        (transformation_id, *setting)
        for transformation_id in [None, *TRANSFORMATION_IDS]
        for setting in [
            (
                rng.choice([4, 4, None]),
                0,
                "sql",
                None,
                rng.choice([random_join_sql(), random_join_sql(), None]),
            ),
            (5, 0, "field_name", None, rng.choice(COLUMNS)),
            (5, 0, rng.choice(["field_rename", None]), None, rng.choice(COLUMNS)),
        ]
    ]
    return [(10_000 + i, *row) for i, row in enumerate(rows)]


def _generate_links(rng):
    steps = [None, 99, *range(1, 6), *range(1, 6)]
    return [
        (link_id, rng.choice([None, *TRANSFORMATION_IDS]), *rng.choices(steps, k=2))
        + (rng.choice([True, True, True, False, None]),)
        for link_id in range(350)
    ]
