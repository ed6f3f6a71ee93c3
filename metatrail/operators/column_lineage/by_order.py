"""Column lineage inferred from step id order, for when the links between steps are unknown.

A *flow* starts with one or more input steps and ends when an input step follows an output step.
Fields propagate only within their flow. A field that several inputs of a flow read from different
sources is ``ambiguous``, since there is no way to tell which input feeds the output.

Within a flow, a field gets a new *version* after each step that renames something to or from it.
Every join key is a field plus its version or step, and is unique on one side, so Spark can split
the skewed partitions of a field that many steps use.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metatrail.functions.aggregates import set_fingerprint
from metatrail.operators.column_lineage.step_fields import STEP_FIELD, read_step_fields
from metatrail.operators.joins import skew_join
from metatrail.operators.ordering import running_counts
from metatrail.sources.schemas import STEP_KEY
from metatrail.sources.scratch import IterationState, materialize

_FIELD_KEY = ["id_transformation", "flow", "field"]
_VERSION_KEY = [*_FIELD_KEY, "version"]


def trace_columns(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trace the lineage of all output columns, assuming that steps run in id order."""
    fields = read_step_fields(attributes, catalog)
    fields = replace(fields, offers=materialize(fields.offers))
    flows = materialize(_assign_flows(fields.steps))
    usages = materialize(_with_field_versions(fields.written, fields.renames, flows))
    targets = usages.filter("target IS NOT NULL").selectExpr(
        *_VERSION_KEY, "target", "id_step AS before_step", "0 AS renames"
    )
    targets = _resolve_original_fields(targets, _resolve_rename_chains(usages))
    providers = _find_provider_steps(
        fields.offers.repartition(*STEP_KEY).join(flows, STEP_KEY)
    )
    failure_reason = (
        F.when(F.isnull("field"), "renamed_away")
        .when(F.col("rival_step") < F.col("before_step"), "ambiguous")
        .otherwise("unresolved")
    )
    is_resolvable = (failure_reason == "unresolved") & (
        F.col("first_step") < F.col("before_step")
    )
    traced = skew_join(targets, providers, _FIELD_KEY, "left")
    return fields.report(
        traced.withColumns(
            {
                "id_step": F.when(is_resolvable, F.col("first_step")),
                "lost": failure_reason,
            }
        )
    )


def _assign_flows(steps: DataFrame) -> DataFrame:
    """Set each step's ``flow`` to the number of output steps before its latest input step."""
    step_counts = running_counts(
        steps,
        ["id_transformation"],
        ["id_step"],
        inputs=F.col("is_input"),
        outputs=F.col("is_output"),
    )
    latest_input_key = ["id_transformation", "inputs"]
    flows = step_counts.filter("is_input").select(
        *latest_input_key, F.col("outputs").alias("flow")
    )
    numbered = skew_join(step_counts, flows, latest_input_key, "left").fillna(
        -1, ["flow"]
    )
    return numbered.select(*STEP_KEY, "flow")


def _with_field_versions(
    written_fields: DataFrame, renames: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return each field usage with the ``version`` it reads, or creates if ``makes`` is true.

    A field is read either to write a ``target`` or to be renamed to the name in ``becomes``.
    """
    rename_inputs = renames.filter("old_field IS NOT NULL").selectExpr(
        *STEP_KEY, "old_field AS field", "field AS becomes"
    )
    rename_outputs = renames.select(*STEP_FIELD, F.lit(True).alias("makes"))
    usages = (
        written_fields.unionByName(rename_inputs, True)
        .unionByName(rename_outputs, True)
        .fillna(False, ["makes"])
    )
    usages = materialize(skew_join(usages, flows, STEP_KEY))
    return running_counts(
        usages, _FIELD_KEY, ["id_step", "makes"], version=F.col("makes")
    )


def _resolve_rename_chains(usages: DataFrame) -> DataFrame:
    """Map each version created by a rename (``made``) to its original ``field``.

    That field is null if the name was renamed away. Uses pointer jumping, so each iteration
    doubles the resolved chain length.
    """
    rename_inputs = usages.filter("becomes IS NOT NULL").selectExpr(
        *STEP_KEY, "becomes AS field", "struct(field, version) AS old"
    )
    links = usages.filter("makes").join(rename_inputs, STEP_FIELD, "left")
    chains = IterationState(
        links.selectExpr(
            "id_transformation",
            "flow",
            "struct(field, version) AS made",
            "old.*",
            "id_step AS before_step",
            "int(old IS NOT NULL) AS renames",
        )
    )
    extended = chains.rows
    while chains.advance(extended, F.count_if(F.col("version") > 0)):
        extended = _resolve_original_fields(chains.rows, chains.rows)
    return chains.rows


def _resolve_original_fields(df: DataFrame, chains: DataFrame) -> DataFrame:
    """Follow each ``field`` and ``version`` back along its rename chain, if it has one."""
    chain_cols = ("field", "version", "before_step")
    chain = F.struct(*chain_cols, "renames").alias("chain")
    joined = skew_join(
        df,
        chains.select("id_transformation", "flow", "made.*", chain),
        _VERSION_KEY,
        "left",
    )
    resolved_cols = {
        name: F.expr(f"if(chain IS NULL, {name}, chain.{name})") for name in chain_cols
    }
    rename_count = F.expr("renames + nvl(chain.renames, 0)")
    return joined.withColumns({**resolved_cols, "renames": rename_count}).drop("chain")


def _find_provider_steps(provided_fields: DataFrame) -> DataFrame:
    """Find the ``first_step`` that provides each field of a flow, and the first conflicting step.

    The conflicting step (``rival_step``) is an input with different sources. Lookups are used only
    if no input provides the field.
    """
    sources_fingerprint = set_fingerprint(
        "source_schema", "source_table", "source_column"
    )
    variants = (
        provided_fields.withColumn("is_lookup", F.col("origin") == "lookup")
        .drop("origin")
        .distinct()
        .groupBy(*_FIELD_KEY, "is_lookup", "id_step")
        .agg(sources_fingerprint.alias("sources"))
        .groupBy(*_FIELD_KEY, "is_lookup", "sources")
        .agg(F.min("id_step").alias("id_step"))
    )
    # Only the first two variants matter, and Spark drops the rest before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(_FIELD_KEY).orderBy("is_lookup", "id_step")
    )
    return (
        variants.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy(_FIELD_KEY)
        .agg(
            F.expr("min(id_step) FILTER (WHERE place = 1) AS first_step"),
            F.expr(
                "min(id_step) FILTER (WHERE place = 2 AND NOT is_lookup) AS rival_step"
            ),
        )
    )
