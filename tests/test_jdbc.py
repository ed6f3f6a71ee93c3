"""Test JDBC reads against an embedded in-memory Derby database, so no server is needed."""

import random
import uuid
from collections import Counter
from contextlib import closing
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail import cli
from metatrail.functions.text import matches_term
from metatrail.plans import export, export_sql, folders, folders_sql, migration, search
from metatrail.sources import schemas
from metatrail.sources.jdbc import (
    SETTINGS_PREFIX,
    Connection,
    InconsistentReadError,
    StaleReadError,
)
from metatrail.sources.output import current_folder
from metatrail.sources.prefilters import TextMatchPrefilter
from metatrail.sources.tables import SourceTables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    build_attribute_rows,
    get_executed_plan,
    create_df,
    count_rows,
    settings,
)

COPIED_TABLES = [
    schemas.CATALOG,
    schemas.EXPORT_LIST,
    schemas.ATTRIBUTES,
    schemas.FLOW_ATTRIBUTES,
    schemas.STEP_LINKS,
    schemas.TRANSFORMATIONS,
    schemas.DIRECTORIES,
]


@pytest.fixture(scope="module", autouse=True)
def database(spark, awkward_source, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    # The password is a dummy test value.
    connection_conf = {
        "url": url,
        "partitions": "3",
        "part_rows": "1",
        "password": "not-a-secret",
    }
    for table in COPIED_TABLES:
        df = (
            SourceTables(spark, awkward_source)
            .read(table)
            .withColumnRenamed("name", "NAME")
        )
        # Spark writes strings as CLOBs, which Derby cannot compare, so filter columns need VARCHAR.
        write_options = {
            "createTableColumnTypes": "table_schema VARCHAR(63), table_name VARCHAR(63)"
        }
        if table is schemas.CATALOG:
            df.write.jdbc(
                f"{url};create=true", table.relation, properties=write_options
            )
        else:
            # PUBLIC is a reserved word in Derby, so these tables cannot use their default names.
            df.write.jdbc(url, table.name)
            connection_conf[f"table.{table.name}"] = table.name
    with settings(
        spark,
        {
            f"{SETTINGS_PREFIX}.etl.{key}": value
            for key, value in connection_conf.items()
        },
    ):
        yield url


@pytest.fixture
def fetched(monkeypatch):
    """Record the rows fetched by each JDBC table read, with their partition ID in ``part``."""
    reads, original_parts = [], Connection._parts

    def spy_parts(*args):
        partitioned_df = original_parts(*args)
        reads.append(
            partitioned_df.withColumn("part", F.spark_partition_id()).collect()
        )
        return partitioned_df

    monkeypatch.setattr(Connection, "_parts", spy_parts)
    return reads


@pytest.fixture
def replace_table(spark, database):
    """Yield a function that points a table at a new relation of given rows and returns its name."""
    original_relations = {}

    def replace(table, rows, **options):
        relation = f"t_{uuid.uuid4().hex}"
        key = f"{SETTINGS_PREFIX}.etl.table.{table.name}"
        create_df(spark, table, rows).coalesce(1).write.jdbc(
            database, relation, properties=options
        )
        original_relations[key] = spark.conf.get(key)
        spark.conf.set(key, relation)
        return relation

    yield replace
    for key, relation in original_relations.items():
        spark.conf.set(key, relation)


@pytest.fixture
def between_parts(spark, database, monkeypatch):
    """Return a queue of SQL statements; each table read runs one after its first partition."""
    pending_statements = []
    original_select = Connection._select

    def select_with_concurrent_write(connection, session, statement, predicates=None):
        if not (predicates and pending_statements):
            return original_select(
                connection, session, statement, predicates=predicates
            )
        first_df, *remaining_dfs = (
            original_select(connection, session, statement, predicates=[predicate])
            for predicate in predicates
        )
        first_df = first_df.checkpoint()
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(database)
        ) as writer:
            writer.createStatement().execute(pending_statements.pop(0))
        return reduce(DataFrame.union, remaining_dfs, first_df)

    monkeypatch.setattr(Connection, "_select", select_with_concurrent_write)
    return pending_statements


def with_connection_settings(spark, **values):
    return settings(
        spark, {f"{SETTINGS_PREFIX}.etl.{key}": value for key, value in values.items()}
    )


def get_partition_sizes(rows):
    return list(Counter(row.part for row in rows).values())


def test_outlier_and_null_ids_do_not_skew_partitions(spark, replace_table, fetched):
    rows = [(key, 0, "x") for key in [2**63 - 1, None, *range(297), -(2**63)]]
    replace_table(schemas.DIRECTORIES, rows)
    assert_rows(SourceTables(spark, "db:etl").directories, rows)
    assert get_partition_sizes(*fetched) == pytest.approx([100, 100, 100], abs=1)


def test_small_table_is_read_once_in_a_single_partition(spark, fetched):
    with with_connection_settings(spark, part_rows="1000"):
        tables = SourceTables(spark, "db:etl")
        assert tables.directories.join(tables.directories, "id_directory").count() == 59
    assert get_partition_sizes(*fetched) == [59]


@pytest.mark.parametrize("attempts", ["0", "1"])
def test_jobs_on_jdbc_source_match_reference_sql(
    spark, awkward_source, fetched, attempts
):
    with with_connection_settings(spark, attempts=attempts):
        matches_df = folders.search_then_path(spark, "db:etl")
        exported_df = export.ddl_export(spark, "db:etl")
    assert_matches_sql(matches_df, awkward_source, folders_sql.SEARCH_THEN_PATH)
    assert_matches_sql(exported_df, awkward_source, export_sql.DDL_EXPORT)
    assert [len(get_partition_sizes(rows)) for rows in fetched] == [3, 3, 3, 3, 1]


def test_snapshot_read_as_source_matches_database(spark, awkward_source, tmp_path):
    migration.repository_snapshot(spark, "db:etl", output=tmp_path)
    snapshot = SourceTables(spark, current_folder(spark, tmp_path / "snapshot"))
    for table in (table for table in COPIED_TABLES if table is not schemas.EXPORT_LIST):
        assert count_rows(snapshot.read(table)) == count_rows(
            SourceTables(spark, awkward_source).read(table)
        )


DIRECTORY_ROWS = [(key, key - 1, "ab"[key % 2] * 3) for key in range(1, 31)]
BOUNDARY_KEYS_FILTER = 'WHERE "id_directory" IN (1, 30)'


@pytest.mark.parametrize(
    "change",
    [
        'UPDATE {} SET "id_directory" = 99 WHERE "id_directory" = 1',
        'UPDATE {} SET "id_directory_parent" = 29 - "id_directory_parent" '
        + BOUNDARY_KEYS_FILTER,
        """UPDATE {} SET "directory_name" = 'renamed' """ + BOUNDARY_KEYS_FILTER,
        "DELETE FROM {} " + BOUNDARY_KEYS_FILTER,
    ],
    ids=["moved key", "swapped values", "longer texts", "deleted rows"],
)
def test_retries_when_table_changes_between_partition_reads(
    spark, database, replace_table, between_parts, change, caplog
):
    relation = replace_table(schemas.DIRECTORIES, DIRECTORY_ROWS)
    between_parts.append(change.format(relation))
    result_df = SourceTables(spark, "db:etl").directories
    assert (
        count_rows(result_df)
        == count_rows(spark.read.jdbc(database, relation))
        != Counter(DIRECTORY_ROWS)
    )
    assert caplog.messages == [f"changed while being read: {relation}"]


@pytest.mark.parametrize(
    ("change", "fetched_again"),
    [
        (
            'UPDATE {} SET "id_directory_parent" = 7 WHERE "id_directory" IN (3, 14, 300, 500)',
            30,
        ),
        ('UPDATE {} SET "id_directory" = 5000 WHERE "id_directory" = 100', 9),
        ('DELETE FROM {} WHERE "id_directory" BETWEEN 20 AND 39', 0),
        ("INSERT INTO {} VALUES (NULL, 0, NULL)", 11),
    ],
    ids=[
        "scattered updates",
        "key moved to a later part",
        "emptied ranges",
        "new null key",
    ],
)
def test_refetches_only_changed_key_ranges(
    spark, database, replace_table, between_parts, fetched, change, fetched_again
):
    relation = replace_table(schemas.DIRECTORIES, [(key, 0, "x") for key in range(960)])
    between_parts.append(change.format(relation))
    result_df = SourceTables(spark, "db:etl").directories
    assert count_rows(result_df) == count_rows(spark.read.jdbc(database, relation))
    assert list(map(len, fetched[1:])) == [fetched_again]


def test_change_during_second_attempt_is_reconciled_in_third(
    spark, database, replace_table, between_parts, fetched
):
    relation = replace_table(schemas.DIRECTORIES, [(key, 0, "x") for key in range(960)])
    between_parts += [
        f'DELETE FROM {relation} WHERE "id_directory" = {key}' for key in (5, 900)
    ]
    result_df = SourceTables(spark, "db:etl").directories
    assert count_rows(result_df) == count_rows(spark.read.jdbc(database, relation))
    assert list(map(len, fetched)) == [960, 9, 9]


def test_database_hash_function_detects_same_length_edits(
    spark, replace_table, between_parts
):
    write_options = {"createTableColumnTypes": "directory_name VARCHAR(9)"}
    relation = replace_table(schemas.DIRECTORIES, DIRECTORY_ROWS, **write_options)
    between_parts.append("""
        CREATE FUNCTION text_hash(text VARCHAR(9)) RETURNS INT LANGUAGE JAVA PARAMETER STYLE JAVA
        EXTERNAL NAME 'org.apache.commons.codec.digest.MurmurHash3.hash32'""")
    assert_rows(SourceTables(spark, "db:etl").directories, DIRECTORY_ROWS)
    between_parts.append(
        f"""UPDATE {relation} SET "directory_name" = 'new' {BOUNDARY_KEYS_FILTER}"""
    )
    with with_connection_settings(spark, text_digest="text_hash({})"):
        assert (
            SourceTables(spark, "db:etl")
            .directories.filter("directory_name = 'new'")
            .count()
            == 2
        )


def test_job_reads_consistent_tables_when_one_changes_after_being_read(
    spark, replace_table, between_parts
):
    replace_table(schemas.DIRECTORIES, [(1, 0, "old"), (2, 0, "new")])
    relation = replace_table(schemas.TRANSFORMATIONS, [(7, 1, "load")])
    between_parts += ["VALUES 1", f'UPDATE {relation} SET "id_directory" = 2']
    assert folders.transformation_path_all(spark, "db:etl").first().directory_0 == "new"


def test_read_fails_when_previously_read_table_is_stale(
    spark, replace_table, between_parts
):
    relation = replace_table(schemas.DIRECTORIES, DIRECTORY_ROWS)
    tables = SourceTables(spark, "db:etl")
    assert_rows(tables.directories, DIRECTORY_ROWS)
    assert tables.export_list.count()
    between_parts.append(f"DELETE FROM {relation} {BOUNDARY_KEYS_FILTER}")
    with pytest.raises(StaleReadError, match=f"{relation} changed between the reads"):
        tables.read(schemas.TRANSFORMATIONS)


def test_cli_restarts_job_after_stale_read(
    spark, replace_table, between_parts, tmp_path, caplog
):
    def join_directories(session, source):
        """Join each transformation to its directory."""
        tables = SourceTables(session, source)
        return tables.transformations.join(tables.directories, "id_directory")

    replace_table(schemas.DIRECTORIES, [(1, 0, "old"), (2, 0, "new")])
    relation = replace_table(schemas.TRANSFORMATIONS, [(7, 1, "load")])
    between_parts += ["VALUES 1", f'UPDATE {relation} SET "id_directory" = 2']
    cli.main(
        ["filed", "db:etl", "--save", str(tmp_path / "filed")],
        {"filed": join_directories},
    )
    assert spark.read.parquet(str(tmp_path / "filed")).first().directory_name == "new"
    assert caplog.messages == [
        f"starting again: {relation} changed between the reads of one job"
    ]


@pytest.mark.parametrize(
    ("values", "digest"),
    [
        ({"url": "jdbc:postgresql://db.example/etl"}, "hashtext(CAST({} AS TEXT))"),
        (
            {"url": "jdbc:postgresql://db.example/etl", "text_digest": "own({})"},
            "own({})",
        ),
        ({"url": "jdbc:derby:postgresql"}, "LENGTH({})"),
    ],
)
def test_text_digest_uses_dialect_default_unless_overridden(spark, values, digest):
    with with_connection_settings(spark, **values):
        assert Connection.named(spark, "etl").text_digest == digest


def test_job_fails_when_table_changes_on_every_attempt(
    spark, replace_table, between_parts, tmp_path
):
    relation = replace_table(schemas.TRANSFORMATIONS, DIRECTORY_ROWS)
    between_parts += 9 * [f'UPDATE {relation} SET "id_directory" = "id_directory" + 1']
    with pytest.raises(
        InconsistentReadError, match=f"{relation} still changed in the last of 3"
    ):
        folders.transformation_path_all(spark, "db:etl", output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_id_filter_is_pushed_down(spark, fetched):
    assert folders.transformation_path_by_ids(spark, "db:etl").count() == 1
    assert [row.id_transformation for row in fetched[0]] == [3129]


def test_simple_filters_are_pushed_down_when_consistency_check_is_disabled(spark):
    with with_connection_settings(spark, attempts="0"):
        plan = get_executed_plan(
            SourceTables(spark, "db:etl").attributes.filter("id_transformation = 3129")
        )
    assert "*EqualTo(id_transformation,3129)" in plan


def test_inline_table_list_is_pushed_down_to_default_catalog_relation(spark, fetched):
    exported_df = export.ddl_export(
        spark, "db:etl", tables=[f"t{n}" for n in range(5)] + ["it's"]
    )
    existing_tables = {
        ("DWH_CORE", name)
        for name, _, status in exported_df.collect()
        if status != "missing"
    }
    assert (
        {(row.table_schema, row.table_name) for row in fetched[0]}
        == existing_tables
        != set()
    )


def test_search_prefilters_rows_in_database(spark, replace_table, fetched):
    matches = ["Straßenliste", "x.STRASSENLISTE", "ſtraſsenlıﬆe", "a\nstrassenLISTEN"]
    non_matches = [
        None,
        "",
        "strasse",
        "Straßenkiste",
        *(f"liste {number}" for number in range(200)),
    ]
    replace_table(
        schemas.ATTRIBUTES,
        build_attribute_rows(*((1, "sql", text) for text in matches + non_matches)),
    )
    result_df = search.attribute_search(spark, "db:etl", term="straßenliste")
    assert_rows(result_df.select("value_str"), zip(matches))
    assert Counter(row.value_str for row in fetched[0]) == Counter(matches)


@pytest.mark.parametrize(
    ("term", "mode"),
    [
        *((term, "contains") for term in ("s", "sSi", "fis", "σя", "%_!", "'ǆ", "𐐨İ")),
        ("ßﬃ", "equals"),
        ("%s_я%", "wildcard"),
    ],
)
def test_prefilter_has_no_false_negatives_for_unicode_case_variants(
    spark, replace_table, term, mode
):
    rng = random.Random(1)
    alphabet = [*"sSßſiIıİﬁﬃfςΣяЯǅ𐐀'", "%_!", "SS", "FFI"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    rows = build_attribute_rows(*((1, "sql", text) for text in texts))
    replace_table(schemas.ATTRIBUTES, rows)
    prefiltered_table = schemas.ATTRIBUTES.narrowed(
        value_str=TextMatchPrefilter(term, mode)
    )
    prefiltered_df = SourceTables(spark, "db:etl").read(prefiltered_table)
    matches = count_rows(
        create_df(spark, schemas.ATTRIBUTES, rows).filter(
            matches_term("value_str", term, mode)
        )
    )
    assert (
        matches
        and matches <= count_rows(prefiltered_df)
        and prefiltered_df.count() < len(texts) / 2
    )


def test_repository_tables_default_to_public_schema(database):
    connection = Connection(database, options={}, relations={})
    assert connection.relation(schemas.ATTRIBUTES) == "public.r_step_attribute"


def test_rejects_relation_with_missing_columns(spark):
    with with_connection_settings(spark, **{"table.r_directory": "r_transformation"}):
        with pytest.raises(
            ValueError, match="lacks the columns directory_name, id_directory_"
        ):
            folders.directory_full_path(spark, "db:etl")


def test_connections_are_closed_after_error(spark, database):
    with with_connection_settings(spark, attempts="0"), pytest.raises(
        Exception, match="USER_RAISED"
    ):
        SourceTables(spark, "db:etl").export_list.selectExpr(
            "raise_error(table_name)"
        ).collect()
    transactions_df = spark.read.jdbc(database, "syscs_diag.transaction_table")
    assert transactions_df.filter("type = 'UserTransaction'").count() == 1


def test_connection_repr_omits_password(spark):
    connection = Connection.named(spark, "etl")
    assert connection.options["password"] not in repr(connection)
