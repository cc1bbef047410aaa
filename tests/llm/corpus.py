"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "ka": ["ka", "ki", "tu", "mo", "ra", "ne", "shi", "yo", "wa", "zu"],
    "el": ["el", "ion", "eau", "que", "é", "on", "lle", "oi", "ment", "ç"],
    "ur": ["ur", "sch", "ß", "ung", "ö", "keit", "ver", "pf", "ach", "tz"],
}

# Force many small tasks and disable automatic broadcast joins.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_words(count, seed, language="ka"):
    """Generate words of one to four syllables. Short words repeat frequently."""
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(word_count, seed, language="ka"):
    return " ".join(generate_words(word_count, seed, language))


def table(spark, **columns):
    """Create a three-partition DataFrame. IDs, turns and labels are integers, the rest strings."""
    int_columns = ("doc_id", "item_id", "conv_id", "turn", "toxic")
    arrays = {
        name: pa.array(values, pa.int64() if name in int_columns else pa.string())
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def create_documents(spark, texts, **columns):
    """Create a DataFrame of documents, numbered from 0 unless ``doc_id`` is given."""
    return table(spark, **{"doc_id": range(len(texts)), "text": texts, **columns})


def collect_by_doc_id(df, column=None):
    """Collect the rows, or the values of a single column, sorted by ``doc_id``."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [row[column] for row in rows] if column else rows
