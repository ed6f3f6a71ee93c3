"""Jobs that find transformations by searching their step attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators import search, terms, word_index
from metatrail.plans import defaults
from metatrail.sources.output import Output, read_table
from metatrail.sources.schemas import TRANSFORMATIONS
from metatrail.sources.tables import SourceTables


def attribute_search(
    spark: SparkSession,
    source: str,
    *,
    term: str = defaults.TABLE_NAME,
    mode: str = "contains",
) -> DataFrame:
    """Return attributes matching a term (case-insensitive) and their transformation's directory id.

    ``mode`` is ``contains``, ``equals`` or ``wildcard``. Searches all codes and includes orphaned
    attributes. Rows are deduplicated and sorted by transformation, code and value, nulls last.
    """
    attributes, transformations = SourceTables(spark, source).together(
        search.attribute_scan_spec(term, mode, *search.HIT_KEY),
        TRANSFORMATIONS.narrowed("id_transformation", "id_directory"),
    )
    return search.search(attributes, transformations, term, mode)


def attribute_search_equals(
    spark: SparkSession, source: str, *, term: str = defaults.TABLE_NAME
) -> DataFrame:
    """Return attributes whose entire value equals a table name, with no schema, quotes or padding."""
    return attribute_search(spark, source, term=term, mode="equals")


def attribute_search_wildcard(
    spark: SparkSession, source: str, *, pattern: str = defaults.TABLE_PATTERN
) -> DataFrame:
    """Return attributes that match a LIKE pattern, for names whose exact spelling is unknown."""
    return attribute_search(spark, source, term=pattern, mode="wildcard")


def attribute_search_fuzzy(
    spark: SparkSession,
    source: str,
    *,
    term: str = defaults.TABLE_NAME,
    max_distance: int = defaults.MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return words that are exact or fuzzy matches for a table name, with their edit distance."""
    tables = SourceTables(spark, source)
    return search.fuzzy_search(
        tables.attributes, tables.transformations, term, max_distance
    )


def search_match_lines(
    spark: SparkSession, source: str, *, term: str = defaults.TABLE_NAME
) -> DataFrame:
    """Return only the matching lines of long SQL statements and notes, with line numbers."""
    scan_spec = search.attribute_scan_spec(
        term, "contains", "id_step_attribute", *search.HIT_KEY
    )
    return search.find_matching_lines(SourceTables(spark, source).read(scan_spec), term)


def attribute_search_batch(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Search for all terms, each with its own match mode, in a single scan of the attributes.

    Writes matches to ``hits``. Terms that are empty or have an unknown mode go to ``invalid_terms``.
    """
    tables = SourceTables(spark, source)
    out = Output(spark, output)
    out.table(
        "invalid_terms",
        terms.invalid_terms(tables.search_terms),
        {"terms": row_count()},
    )
    hits = terms.find_term_hits(
        tables.attributes, tables.transformations, tables.search_terms
    )
    return out.table("hits", hits)


def search_term_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each search term's usage counts and the directory that uses it most."""
    tables = SourceTables(spark, source)
    return terms.summarize_terms(
        tables.attributes, tables.transformations, tables.search_terms
    )


def listed_table_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count transformations with a substring or exact match for each table on the export list."""
    tables = SourceTables(spark, source)
    return terms.count_table_usage(tables.attributes, tables.export_list)


def attribute_report_sorted(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Globally sort and number the distinct attributes, for review and for comparing runs.

    Writes ``report``. Reading its files in filename order yields rows sorted by ``row_no``.
    """
    tables = SourceTables(spark, source)
    report = search.build_numbered_report(tables.attributes, tables.transformations)
    return Output(spark, output).table("report", report)


def attribute_word_index(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Build an inverted index from words to transformations so repeated searches avoid full scans.

    Writes ``index``, which ``word_lookup`` reads.
    """
    index = word_index.build_index(SourceTables(spark, source).attributes)
    return Output(spark, output).table("index", index)


def word_lookup(
    spark: SparkSession, source: str, *, word: str = defaults.TABLE_NAME
) -> DataFrame:
    """Look up a word in the index; ``source`` is the output path of ``attribute_word_index``."""
    return word_index.lookup_word(
        read_table(spark, Output(spark, source).path("index")), word
    )


def table_rename_rewrite(
    spark: SparkSession,
    source: str,
    *,
    old_name: str = defaults.TABLE_NAME,
    new_name: str = defaults.NEW_TABLE_NAME,
    output: str | None = None,
) -> DataFrame:
    """Replace whole-word references to a renamed table and return the changed attributes.

    Writes ``attributes``, a full copy of the attribute table with the new values.
    """
    rewritten_df = search.rename_table(
        SourceTables(spark, source).attributes, old_name, new_name
    )
    Output(spark, output).table("attributes", rewritten_df.drop("replacements"))
    return (
        rewritten_df.filter(F.col("replacements") > 0)
        .withColumnRenamed("value_str", "new_value")
        .select(
            "id_step_attribute",
            "id_transformation",
            "code",
            "new_value",
            "replacements",
        )
        .distinct()
    )
