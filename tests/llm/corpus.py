"""Helpers for building small synthetic test corpora."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row key node body words block bucket start length ids rank piece spans kept score
    cluster_id candidates edits kind names sequence sentences host path item_id n_items offset
    """.split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. The same seed gives the same text; different seeds give unrelated text."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mi no pü ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with up to three partitions from a list of tuples."""
    columns = [
        pa.array([row[i] for row in rows], data_type)
        for i, data_type in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types))).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def get_component_min_ids(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        node in get_executed_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
