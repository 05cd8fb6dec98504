"""Synthetic text and table helpers for the tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"


def words(seed, n, vocab_size=5000):
    """Generate ``n`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def generate_text(seed, n, vocab_size=5000):
    """Generate a text of ``n`` space-separated random words."""
    return " ".join(words(seed, n, vocab_size))


def generate_language_text(seed, syllables, n):
    """Generate ``n`` words of a synthetic language built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n)
    )


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)


def collect_sorted(df, key="doc_id"):
    """Collect rows sorted by the ``key`` column, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))


def write_input_table(df, data_dir, table_name):
    """Write ``df`` as a Parquet table under ``data_dir`` and return that directory."""
    df.coalesce(1).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)
