"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "row source shard piece copies count node root block route score repeats leaks row_key n_bytes"
    " n_tokens n_shingles component_id start offset own"
).split()


def prose(
    seed,
    n_words,
    syllables=("ta", "ri", "mo", "ne", "su", "lé", "ka", "vo", "pi", "zu"),
):
    """Generate random text that shares no long passage with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (id, text) rows with null, empty, duplicate, periodic, very long and non-ASCII values."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "12 + 34 = 46 ☃"),
        (9007, "a" * 3000),
        (9008, "la la " * 700),
        (
            9009,
            "𝄞 日本語\u00a0のテキスト\u2003\x00\x1f\x85 " * 40
            + "<|endoftext|> <s> it's",
        ),
        (9010, prose("long", 60_000)),
        (None, prose("no id", 90)),
        (None, prose("no id either", 90)),
        (None, None),
        (9011, prose("twice", 120)),
        (9011, prose("twice", 120)),
        (9012, prose("same id", 100)),
        (9012, prose("other text", 100)),
    ]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) rows, adding a null string column per conflicting name."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)
    return docs.selectExpr(
        "*", *(f"string(null) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of an input table as a list of tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))
