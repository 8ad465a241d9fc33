"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfscope.llm.tokenizing import DEFAULT_TOKENIZER

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "score",
    "line",
    "label",
    "draw",
    "origin",
    "address",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "word",
    "trailing spaces   ",
    "  leading, and  double  spaces.\n\n\nit's 12,345.6 o'clock...\r\nwe'll",
    "no-break\u00a0 \u00a0space \u2003 \u3000 \u0085 \x1c \x00 é, ß. 日本語 🌱🌱",
    "a  <|endoftext|> b<|endoftext|>. <|end",
    "x" * 20_000,
    "many short words. " * 40_000,
]


def table(spark, rows, **column_types):
    """Create a DataFrame from ``rows``, with an extra column for each conflicting column name."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with optional ``source`` and ``lang``."""
    padded_rows = [(*row, *("site", "en")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        padded_rows,
        doc_id="int64",
        text="string",
        source="string",
        lang="string",
    )


def embeddings(spark, rows):
    return table(spark, list(rows), vec_id="int64", embedding=pa.list_(pa.float32()))


def make_edge_case_documents():
    """Return a row for each edge-case text, plus a duplicate row, a duplicate ID and rows with null IDs."""
    duplicates = [(50, "twice"), (50, "twice"), (51, "one"), (51, "other")]
    return [*enumerate(EDGE_CASE_TEXTS), *duplicates, (None, "no id"), (None, None)]


def make_random_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def plain_ids(text, name=DEFAULT_TOKENIZER):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def crc(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())
