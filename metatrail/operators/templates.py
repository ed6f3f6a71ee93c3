"""Group stored queries that differ only in literal values, comments, case and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions import sql_text


def summarize_query_templates(attributes: DataFrame) -> DataFrame:
    """Each ``template`` with its numbers of ``statements``, ``texts`` and ``transformations``.

    Counting three things distinctly triples the rows. They carry digests instead of the long
    texts, so a task sends each template on only once.
    """
    queries = attributes.filter("code = 'sql' AND value_str IS NOT NULL").select(
        "id_step_attribute",
        "id_transformation",
        F.unhex(F.sha2("value_str", 256)).alias("text"),
        sql_text.template("value_str").alias("template"),
    )
    return (
        queries.groupBy(F.unhex(F.sha2("template", 256)).alias("digest"))
        .agg(
            F.min("template").alias("template"),
            F.count_distinct("id_step_attribute").alias("statements"),
            F.min("id_step_attribute").alias("first_attribute"),
            F.count_distinct("text").alias("texts"),
            F.count_distinct("id_transformation").alias("transformations"),
        )
        .filter("template != ''")
        .drop("digest")
    )
