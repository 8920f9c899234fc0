"""Shared test data builders and reference implementations for the LLM operator tests."""

import os
import random

from tallyard.operators.tables import create_local_dataframe
from tests.support.fixtures import get_data_set_path

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score n_tokens token_ids decoded fingerprint identity row nth root size copies spans "
    "node vector host part speaker key weight _salt"
).split()


def get_corpus_dir() -> str:
    return str(get_data_set_path("sf0.01"))


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_documents_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *[f"'x' AS {name}" for name in extra_columns], "map(1, 2) AS `a.b`"
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra te vi do pu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
