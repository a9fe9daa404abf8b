"""Brute-force reference implementations of the operators."""

from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.support import Rows


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_substrings(rows: Rows, length: int) -> list[tuple]:
    """Return (doc ID, removed byte ranges, remaining bytes) for each row."""
    first_doc_ids = {}
    encoded_docs = [
        (doc_id, _bytes(text)) for doc_id, text in rows if doc_id is not None
    ]
    for doc_id, data in sorted(encoded_docs):
        for i in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[i : i + length], doc_id)
    results = []
    for doc_id, text in rows:
        data, mask = _bytes(text), bytearray(len(_bytes(text)))
        for i in range(len(data) - length + 1):
            if doc_id is not None and first_doc_ids[data[i : i + length]] < doc_id:
                mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        remaining = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), remaining)
        )
    return results


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = _bytes(text).split()
    lines = [line for line in _bytes(text).split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_chars = len(b"".join(words).decode())
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def drop_common_lines(
    indexed_rows: Rows, rows: Rows, min_documents: int
) -> list[tuple]:
    """Return (doc ID, cleaned text, original line count, dropped line count) for each row."""
    docs_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in _bytes(text).split(b"\n"):
            if line.strip() and doc_id is not None:
                docs_by_line[line.strip().lower()].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = _bytes(text).split(b"\n")
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[line.strip().lower()]) < min_documents
        ]
        cleaned_text = text and b"\n".join(kept_lines).decode()
        results.append((doc_id, cleaned_text, len(lines), len(lines) - len(kept_lines)))
    return results


def _shingles(text: str | None, size: int) -> set:
    words = _bytes(text).lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return {b" ".join(words[i : i + size]) for i in starts}


def similar_pairs(
    rows: Rows, shingle_size: int = 5, threshold_pct: int = 80
) -> tuple[list[tuple], list[tuple]]:
    """Find all pairs that meet the Jaccard similarity threshold.

    Returns (doc ID, class ID, neighbor count) for each row, and both class IDs with the
    intersection and union sizes for each similar pair of distinct texts. A class ID is the lowest
    doc ID among identical texts.
    """
    shingle_sets = {
        row: shingles
        for row in rows
        if row[0] is not None and (shingles := _shingles(row[1], shingle_size))
    }
    class_ids = {text: doc_id for doc_id, text in sorted(shingle_sets, reverse=True)}
    degrees, pairs = Counter(), {}
    for left, right in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        n_union = len(shingle_sets[left] | shingle_sets[right])
        if 100 * n_shared >= threshold_pct * n_union:
            degrees.update((left, right))
            if len(texts := frozenset((left[1], right[1]))) == 2:
                pairs[texts] = (*sorted(map(class_ids.get, texts)), n_shared, n_union)
    members = [
        (row[0], class_ids[row[1]] if row in shingle_sets else row[0], degrees[row])
        for row in rows
    ]
    return members, list(pairs.values())


def near_duplicates(
    rows: Rows, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return (doc ID, shingle count, connected component ID) for each row."""
    shingle_sets = [(doc_id, _shingles(text, shingle_size)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        n_shared = (
            0 if components[left_id] == components[right_id] else len(left & right)
        )
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


def best_match(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of `text` and its earliest end position."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, token in enumerate(text, 1):
        previous, column = column, [0]
        for i, expected in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (expected != token),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def remove_repeated_phrases(rows: Rows, ngram_size: int) -> list[tuple]:
    """Return (doc ID, word count, removed word ranges, remaining text) for each row."""
    first_seen = {}
    for doc_id, text in rows:
        words = _bytes(text).split()
        for i in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            phrase = tuple(words[i : i + ngram_size])
            first_seen[phrase] = min(first_seen.get(phrase, (doc_id, i)), (doc_id, i))
    results = []
    for doc_id, text in rows:
        words = _bytes(text).split()
        mask = [False] * len(words)
        for i in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            if first_seen[tuple(words[i : i + ngram_size])] < (doc_id, i):
                mask[i : i + ngram_size] = [True] * ngram_size
        runs = [
            list(run)
            for masked, run in groupby(range(len(words)), mask.__getitem__)
            if masked
        ]
        remaining = b" ".join(
            word for word, masked in zip(words, mask) if not masked
        ).decode()
        results.append(
            (
                doc_id,
                len(words),
                tuple((run[0], run[-1] + 1) for run in runs),
                remaining,
            )
        )
    return results


def group_conversations(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (ID, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    normalized = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in turns
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_prefix_trie(conversations: dict[int, list]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the ID, depth, parent ID, member count, child count, leaf count, words saved
    and the IDs of the conversations that end at the node.
    """
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    nodes = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        words_saved = sum(
            (len(members[n]) - 1) * len(_bytes(n[-1][1]).split()) for n in subtree if n
        )
        parent_id = members[node[:-1]][0] if node else None
        n_leaves = sum(not child_counts[other] for other in subtree)
        terminal_ids = tuple(
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        nodes.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                child_counts[node],
                n_leaves,
                words_saved,
                terminal_ids,
            )
        )
    return nodes
