"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a trie with failure links, following Song et al. (2021), "Fast
WordPiece Tokenization". When a byte has no outgoing edge, the node's failure link gives the node
to resume from and its pop count gives the number of pieces completed, so no byte is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame

from metatrail.llm.batches import add_text_metrics
from metatrail.llm.vocabulary import Vocabulary

# Limits the size of the broadcast automaton, which has at most one node per vocabulary byte.
MAX_VOCABULARY_BYTES = 1 << 23

# Maximum number of words whose piece counts are cached per task.
_WORD_CACHE_SIZE = 1 << 18

_START, _CONTINUE, _DEAD_END = 0, 1, -1

# (trie edges keyed by ``node << 8 | byte``, failure link per node, pop count per node)
Automaton = tuple[dict[int, int], list[int], list[int]]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns to the documents.

    Words are split on ASCII whitespace and have no length limit. Each word is tokenized by greedy
    longest-match-first. A word that cannot be fully matched is unknown and counts as one token.
    All counts are zero for null and empty texts. Rows, including duplicates, are processed
    independently and without truncation. Existing columns with the output names are overwritten,
    and empty input yields empty output.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))
    cached_count_pieces = None

    def compute_counts(texts: list[bytes]) -> Iterator[tuple]:
        nonlocal cached_count_pieces
        cached_count_pieces = cached_count_pieces or lru_cache(_WORD_CACHE_SIZE)(
            partial(count_pieces, automaton.value)
        )
        for text in texts:
            piece_counts = list(map(cached_count_pieces, text.split()))
            n_unknown = piece_counts.count(0)
            yield len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    return add_text_metrics(
        docs, compute_counts, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )


def build_automaton(vocabulary: Vocabulary) -> Automaton:
    """Build the trie breadth-first, so that failure links always point to fully built nodes."""
    if (
        sum(map(len, [*vocabulary.starting, *vocabulary.continuing]))
        > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(f"a vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes")
    edges = {}
    failure_links = [_DEAD_END, _DEAD_END]
    pop_counts = [0, 0]
    frontier = [(piece, _START) for piece in vocabulary.starting]
    frontier += [(piece, _CONTINUE) for piece in vocabulary.continuing]
    # Sorting ensures that a piece creates its terminal node before a longer piece traverses it.
    frontier.sort()
    depth = 0
    while frontier := [(piece, node) for piece, node in frontier if len(piece) > depth]:
        for i, (piece, parent) in enumerate(frontier):
            byte = piece[depth]
            if parent << 8 | byte not in edges:
                link, pop_count = _CONTINUE, 1
                if len(piece) > depth + 1:
                    link = failure_links[parent]
                    pop_count = pop_counts[parent]
                    while link != _DEAD_END and link << 8 | byte not in edges:
                        link, pop_count = (
                            failure_links[link],
                            pop_count + pop_counts[link],
                        )
                    link = edges.get(link << 8 | byte, _DEAD_END)
                edges[parent << 8 | byte] = len(failure_links)
                failure_links.append(link)
                pop_counts.append(pop_count)
            frontier[i] = piece, edges[parent << 8 | byte]
        depth += 1
    return edges, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Return the number of pieces in ``word``, or 0 if the word is unknown."""
    edges, failure_links, pop_counts = automaton
    node, n_pieces = _START, 0
    for byte in word:
        while (child := edges.get(node << 8 | byte)) is None:
            if node == _DEAD_END:
                return 0
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
        node = child
    while node not in (_CONTINUE, _DEAD_END):
        node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
    return n_pieces if node == _CONTINUE else 0
