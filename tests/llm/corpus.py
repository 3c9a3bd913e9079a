"""Test DataFrame builders and reference implementations for the corpus operators. All texts are synthetic."""

import random
import re

import numpy as np

from cardsieve.runtime.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "spans",
    "kept",
    "node",
    "ids",
    "length",
    "host",
    "payload",
    "vector",
    "_salt",
)


def random_text(n_words, seed):
    """Generate a text of random words in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a documents DataFrame from (ID, text) pairs, with extra columns to expose name collisions."""
    records = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return with_conflicting_columns(create_local_df(spark, records, DOCUMENTS_SCHEMA))


def embeddings(spark, rows, element_type="float"):
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        create_local_df(
            spark, records, f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component, using union-find."""
    parents = {node_id: node_id for node_id in node_ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node_id: find_root(node_id) for node_id in node_ids}


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_near_duplicate_groups(texts, width):
    """Map each ID to the smallest in its group, using the exact Jaccard similarity of all pairs sharing a shingle."""
    shingles_by_id = {
        doc_id: shingle_set(text, width) for doc_id, text in texts.items()
    }
    inverted_index = {}
    edges = []
    for doc_id, shingles in shingles_by_id.items():
        for candidate_id in set().union(
            *(inverted_index.get(shingle, ()) for shingle in shingles)
        ):
            if 100 * len(shingles & shingles_by_id[candidate_id]) >= 80 * len(
                shingles | shingles_by_id[candidate_id]
            ):
                edges.append((doc_id, candidate_id))
        for shingle in shingles:
            inverted_index.setdefault(shingle, []).append(doc_id)
    return find_connected_components(texts, edges)
