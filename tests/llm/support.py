"""Test helpers for generating synthetic text and documents."""

import random

from hypothesis import HealthCheck, settings

from spendmap.session import create_empty_df, create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Use deterministic examples and no timing checks so results don't depend on machine load.
many_examples = settings(
    max_examples=400,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)


def generate_text(seed, num_words):
    """Generate a deterministic sequence of pseudo-words that varies with the seed."""
    rng = random.Random(seed)
    syllables = "an be ci do ék fu ga ho il ju ko lä mo nu ör pi qu ra so tü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    """Create a DataFrame from the rows and repartition it unless it is empty."""
    rows = list(rows)
    if not rows:
        return create_empty_df(spark, schema)
    return create_local_df(spark, rows, schema).repartition(num_partitions)


def with_clashing_columns(df, *column_names):
    """Add columns whose names collide with those the operators use internally."""
    for name in column_names:
        df = df.selectExpr("*", f"'mine' AS `{name}`")
    return df


def sort_rows(rows):
    """Return the rows as sorted tuples for comparison, allowing mixed types and nulls."""
    return sorted(map(tuple, rows), key=repr)
