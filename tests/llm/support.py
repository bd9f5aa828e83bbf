"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "row",
    "node",
    "copies",
    "kept",
    "score",
    "removed",
    "N_WORDS",
    "start",
    "ids",
    "a.b",
]


def generate_text(seed, n_words):
    """Generate random sentences with no accidentally repeated word 5-grams."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("abcdeéfghiklmnoprstuß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in random_words
    ).strip()


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, duplicates, extreme IDs, unusual characters and a very long text."""
    shared_passage = generate_text("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, f"{generate_text(6, 30)} {shared_passage}"),
        (7, generate_text(7, 50)),
        (7, generate_text(7, 50)),
        (8, generate_text("8a", 45)),
        (8, f"{shared_passage}\n\n{generate_text('8b', 45)}"),
        (None, f"{generate_text('no id', 40)} {shared_passage} "),
        (None, None),
        (None, generate_text("also no id", 40)),
        (-(2**63), "日本語の文章。" * 30 + " no break \x00 😀 <|endoftext|> a ^ b ^^"),
        (2**63 - 2, "日本語の文章。" * 20),
        (9, "again " * 100),
        (10, f"{generate_text('long', 60_000)} {shared_passage}"),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return create_df_with_conflicting_columns(spark, columns).repartition(partitions)


def create_df_with_conflicting_columns(spark, columns):
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([None if i % 2 else "extra" for i in range(n_rows)], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def count_rows(df, *columns):
    """Return the rows of a DataFrame as a multiset of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def find_connected_components(n_nodes, edges):
    """Return each node's connected component as a set, in a list indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
