"""Small test corpora and helpers. All texts here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally. Every test corpus includes them to catch name collisions.
CLASHING_COLUMNS = "doc_key row label size hash group score count node matches ids start shard tie weight kept".split()


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "tu")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, num_edits, seed):
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{rng.random()}"[:8].replace(".", "")], [words[pos], "extra"]]
        )
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, "WORD "),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 80)),
    (8, generate_text(6, 80).replace(" ", "\r\n")),
    (None, generate_text(6, 80)),
    (None, "a text without an id"),
    (None, None),
    (
        -9,
        "École d'été, Straße №5\u00a0\u2028 \x00 中文 😀 𐐀𐐁 e\u0301 <|endoftext|> it's",
    ),
    (10, "12 345 -- !!"),
    (11, "z" * 20_000),
    (12, LONG_TEXT),
    (2**63 - 1, apply_random_edits(LONG_TEXT, 20, 0)),
]


def corpus(spark, rows, **extra_columns):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)
    return docs.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in extra_columns}
    )


def read_parquet_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_lowercase_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def smallest_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
