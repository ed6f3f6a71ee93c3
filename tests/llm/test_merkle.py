import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from metatrail.llm import jobs
from metatrail.llm.corpus import DOCUMENTS
from metatrail.llm.merkle import (
    fingerprint_documents,
    merkle_similarity,
    locate_edits,
    merkle_summary,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents_from_texts,
    edge_case_documents,
    random_text,
    uses_python,
    write_corpus,
)
from tests.support import assert_rows, create_df

LINES = [f"{random_text(i, 5)}. {random_text(-i - 1, 5)}." for i in range(60)]


def node_hash(level, parts):
    return sha256(":".join([level, *parts]).encode()).hexdigest()


def split_leaves(paragraph):
    def find_leaf_end(start):
        for pos in range(start + 24, min(start + 129, len(paragraph))):
            if paragraph[pos] in ".!?。！？؟।":
                return pos + 1
            if paragraph[pos] == paragraph[pos + 2 : pos + 3]:
                return pos + 3
        return start + 128

    start = 0
    while start < len(paragraph):
        yield paragraph[start : (start := find_leaf_end(start))]


def split_sections(text):
    sections = [[]]
    for paragraph in filter(None, re.split(r"(?<=\n)(?!\n)", text)):
        sections[-1].append(paragraph)
        is_boundary = paragraph.endswith("\n\n") or len(paragraph) % 8 == 1
        if len(sections[-1]) >= (4 if is_boundary else 64):
            sections.append([])
    return [section for section in sections if section]


def reference_root_hash(text):
    def hash_paragraph(paragraph):
        return node_hash(
            "paragraph", [node_hash("leaf", [leaf]) for leaf in split_leaves(paragraph)]
        )

    section_hashes = [
        node_hash("section", map(hash_paragraph, section))
        for section in split_sections(text or "")
    ]
    return node_hash("document", section_hashes)


def reference_similarity(*texts):
    left, right = (
        {
            leaf
            for section in split_sections(text)
            for line in section
            for leaf in split_leaves(line)
        }
        | {(text,)}
        for text in texts
    )
    return 2 * len(left & right) / (len(left) + len(right))


def compute_similarities(spark, pairs):
    pairs_df = create_df(spark, "one string, other string", pairs)
    summaries_df = pairs_df.withColumns(
        {name: merkle_summary(F.col(name)) for name in pairs_df.columns}
    )
    scores = [
        row[0]
        for row in summaries_df.select(
            merkle_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]
    assert scores == [reference_similarity(*pair) for pair in pairs]
    return scores


def join_lines(lines):
    return "".join(f"{line}\n" for line in lines)


def locate_line(lines, line_index):
    sections = split_sections(join_lines(lines[: line_index + 1]))
    return len(sections) - 1, len(sections[-1]) - 1


def test_root_hashes_match_reference_without_python_udfs(spark, sample_source):
    texts = read_column_by_id(sample_source, DOCUMENTS, "text")
    result_df = jobs.document_fingerprints(spark, sample_source).drop("tree")
    assert_rows(
        result_df,
        [(doc_id, reference_root_hash(text)) for doc_id, text in texts.items()],
    )
    assert not uses_python(result_df)


def test_texts_differing_only_in_separators_have_different_root_hashes(spark):
    texts = ["a. b", "a\nb", "a\n\nb", "a:b", "a.b", "a. b\n", "a. b. ", "", "\n", ". "]
    roots_df = (
        fingerprint_documents(documents_from_texts(spark, texts))
        .select("fingerprint")
        .distinct()
    )
    assert roots_df.count() == len(texts)


def test_similarity_decreases_with_more_edits(spark):
    variants = [LINES, LINES[1:], LINES[:40], LINES[:10], ["something else"]]
    pairs = [(join_lines(LINES), join_lines(variant)) for variant in variants]
    identical, shifted, high_overlap, low_overlap, disjoint = compute_similarities(
        spark, pairs
    )
    assert (
        identical
        == 1
        > shifted
        > 0.95
        > high_overlap
        > 0.7
        > low_overlap
        > 0.2
        > disjoint
        == 0
    )


def test_detects_partial_overlap_within_long_line_in_any_script(spark):
    rng = random.Random(1)
    ideographs = [chr(code_point) for code_point in range(0x4E00, 0x4EC8)]
    alphabets = [
        "abcdefghij ",
        "ab cdefghijk?",
        [*ideographs, *10 * "。"],
        ideographs,
        "🙂𝐀𝐁𝐂𝐃𝐄𝐅",
    ]
    lines = ["".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets]
    scores = compute_similarities(
        spark, [(line, line[3:20_000] + line[:20_000:-1]) for line in lines]
    )
    assert all(0.55 < score < 0.7 for score in scores)
    assert compute_similarities(spark, [(line, line[::-1]) for line in lines]) == 5 * [
        0
    ]


def test_tree_diff_locates_edited_paragraphs(spark, tmp_path):
    edited = [*LINES[:7], "inserted", *LINES[7:30], "rewritten", *LINES[31:]]
    old_docs = {1: LINES, 2: LINES, 3: ["a", "b"], 4: ["gone"], 6: ["twice", "twice"]}
    new_docs = {1: LINES, 2: edited, 3: ["b", "a"], 5: ["new"], 6: ["twice"]}
    old_source, new_source = (
        write_corpus(
            tmp_path / name,
            [(doc_id, join_lines(lines)) for doc_id, lines in version.items()],
        )
        for name, version in (("old", old_docs), ("new", new_docs))
    )
    assert_rows(
        jobs.document_edits(spark, new_source, earlier=old_source),
        [
            (2, "added", *locate_line(edited, 7)),
            (2, "added", *locate_line(edited, 31)),
            (2, "removed", *locate_line(LINES, 30)),
            (3, "reordered", None, None),
            (4, "removed", 0, 0),
            (5, "added", 0, 0),
            (6, "removed", *locate_line(old_docs[6], 1)),
        ],
    )


def test_edge_case_rows_are_fingerprinted_and_identical_versions_have_no_edits(spark):
    trees_df = fingerprint_documents(edge_case_documents(spark))
    expected = [
        (doc_id, reference_root_hash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(trees_df.select("doc_id", "fingerprint"), expected)
    assert_rows(locate_edits(trees_df, trees_df.dropDuplicates(["doc_id", "text"])), [])


def test_hashes_text_with_many_paragraphs_without_truncation(spark):
    text = "\n".join(map(str, range(100_000)))
    assert fingerprint_documents(documents_from_texts(spark, [text])).select(
        "fingerprint"
    ).first() == (reference_root_hash(text),)
