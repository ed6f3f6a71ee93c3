"""Fingerprint documents by Merkle trees, with built-in functions only.

The root's children are sections, theirs are paragraphs, and theirs are leaves of a few words. The
parts of each level spell the text exactly. All their ends depend on content alone, so an edit
leaves the nodes away from it as they were, also inside one long line and in any script.

A node's hash is the SHA-256 of its children's hashes. Each level hashes under its own name, so no
text can pose as a node of another level. A text is hashed one section at a time, and only what is
asked for is kept of each, so memory stays within a small multiple of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metatrail.llm.corpus import let, text_or_empty
from metatrail.sources.scratch import materialize

# A line with the line feeds after it.
_PARAGRAPH_PATTERN = r"(?!\z)[^\n]*+\n*+"

# From 4 to 64 paragraphs, up to one that a blank line follows or whose length is a multiple of 8.
_SECTION_END_PATTERN = r"[^\n]*+\n\n|(?:[^\n]{8})*+\n"
_SECTION_PATTERN = rf"(?:{_PARAGRAPH_PATTERN}){{1,3}}+(?:(?!{_SECTION_END_PATTERN}){_PARAGRAPH_PATTERN}){{0,60}}+(?:{_PARAGRAPH_PATTERN})?+"

# 24 characters or more, up to the end of a sentence or one that repeats the last but one.
_SENTENCE_TERMINATORS = ".!?。！？؟।"
_LEAF_PATTERN = rf"(?s).{{24,128}}?(?:[{_SENTENCE_TERMINATORS}]|(.).\1)|.{{1,128}}"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Annotate documents with their ``tree`` and its root hash, the ``fingerprint``.

    Fingerprints are equal exactly if the texts are. A null text has that of the empty text. Each
    row is read in full and on its own, repeated or not. Columns with the names of the results are
    replaced, and no rows give no rows.
    """
    trees = docs.withColumn("tree", merkle_tree(text_or_empty()))
    return trees.withColumn("fingerprint", F.col("tree.hash"))


def merkle_tree(text: Column) -> Column:
    """A text's tree down to its paragraphs, as nodes of a ``hash`` and their ``children``."""

    def section(paragraphs: Column) -> Column:
        digests = F.transform(
            paragraphs, lambda own: F.struct(F.unhex(own["hash"]).alias("hash"))
        )
        return digests.alias("children")

    return _build_document_node(
        text, section, lambda sections: sections.alias("children")
    )


def merkle_summary(text: Column) -> Column:
    """The two ends of a text's tree: the root's ``hash`` and 64 bits of all distinct ``leaves``."""

    def leaves(children: Column) -> Column:
        return F.array_distinct(F.flatten(children["leaves"])).alias("leaves")

    return _build_document_node(text, leaves, leaves)


def merkle_similarity(outline: Column, other: Column) -> Column:
    """The share of their leaves and roots that two outlines have in common; 1 for equal texts."""
    same_root = (outline["hash"] == other["hash"]).cast("int")
    shared = F.size(F.array_intersect(outline["leaves"], other["leaves"])) + same_root
    return 2 * shared / (F.size(outline["leaves"]) + F.size(other["leaves"]) + 2)


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report where two versions of a corpus differ. Both have ``doc_id`` and ``tree``.

    Only branches whose hash has no counterpart in the other version of the document are opened.
    Returns ``doc_id``, ``change``, ``section`` and ``paragraph`` (within the section, both from 0).
    A paragraph is ``removed`` from the old version or ``added`` to the new. A document whose
    paragraphs only changed places has one row, ``reordered``. Rows without an id are left out,
    as they have no other version, and repeated rows count once. Other columns are ignored, and no
    rows give no rows.
    """

    def version(docs: DataFrame, change: str) -> DataFrame:
        return docs.filter("doc_id IS NOT NULL").select(
            "doc_id", F.lit(change).alias("change"), F.lit([0]).alias("path"), "tree.*"
        )

    roots = version(old, "removed").union(version(new, "added"))
    roots = materialize(
        _find_unmatched_nodes(roots.dropDuplicates(["doc_id", "hash", "change"]))
    )
    paragraphs = _find_unmatched_nodes(
        _explode_children(_find_unmatched_nodes(_explode_children(roots)))
    )
    return (
        roots.select("doc_id")
        .distinct()
        .join(paragraphs, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("change", F.lit("reordered")).alias("change"),
            F.col("path")[1].alias("section"),
            F.col("path")[2].alias("paragraph"),
        )
    )


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256).alias("hash")


def _parts(text: Column, pattern: str, node: Callable[[Column], Column]) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), node)


def _build_node(
    level: str, children: Column, keep: Callable[[Column], Column]
) -> Column:
    return let(
        children, lambda own: F.struct(_hash_node(level, own["hash"]), keep(own))
    )


def _build_document_node(
    text: Column,
    of_paragraphs: Callable[[Column], Column],
    of_sections: Callable[[Column], Column],
) -> Column:
    """The root, given what a section keeps of its paragraphs and the root of its sections."""

    def section(part: Column) -> Column:
        return _build_node(
            "section",
            _parts(part, _PARAGRAPH_PATTERN, _build_paragraph_node),
            of_paragraphs,
        )

    return _build_node("document", _parts(text, _SECTION_PATTERN, section), of_sections)


def _build_paragraph_node(line: Column) -> Column:
    def node(hashes: Column) -> Column:
        leaves = F.transform(hashes, lambda own: F.xxhash64(own))
        return F.struct(_hash_node("paragraph", hashes), leaves.alias("leaves"))

    return let(_parts(line, _LEAF_PATTERN, lambda leaf: _hash_node("leaf", leaf)), node)


def _explode_children(nodes: DataFrame) -> DataFrame:
    opened = nodes.select(
        "doc_id", "change", "path", F.posexplode("children").alias("at", "node")
    )
    path = F.array_append("path", F.col("at"))
    return opened.select("doc_id", "change", path.alias("path"), "node.*")


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that are left once equal hashes of a document's two versions are paired off."""
    both = Window.partitionBy("doc_id", "hash")
    own = Window.partitionBy("doc_id", "hash", "change")
    counterparts = F.count("hash").over(both) - F.count("hash").over(own)
    is_left = F.row_number().over(own.orderBy("path")) > counterparts
    return nodes.withColumn("is_left", is_left).filter("is_left").drop("is_left")
