"""Synthetic texts and DataFrames for tests, built from randomly generated words."""

import random

from pyspark.sql.functions import lit

from newsift.session import create_small_dataframe

# Column names the operators use internally, added to inputs to check for name collisions.
CONFLICTING_COLUMNS = "row shard id key node root size score matches blocks host rule class rank kept".split()


def vocabulary(letters="abcdefghijklmnop", size=3000, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


WORDS = vocabulary()


def generate_text(seed, num_words, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=num_words))


def replace_words(text, positions, tag):
    words = text.split()
    for position in positions:
        words[position] = f"{tag}x{position}"
    return " ".join(words)


def with_conflicting_columns(df):
    extra_columns = [
        lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "odd.`name")
    ]
    return df.select("*", *extra_columns)


def make_documents(spark, rows, num_partitions=3):
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(docs.repartition(num_partitions))


def sort_by_repr(rows):
    """Return rows as tuples sorted by repr, so that rows containing nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)
