"""Synthetic documents and URLs, and helpers for comparing results with reference implementations."""

import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from earlybell.definitions import definition
from tests.support import frame

SYLLABLES = "ba den fi gor hu jal ke lin mo nur pé qui ro sta tü ven wo zy".split()


def prose(seed, words=120):
    """Generate clean text from synthetic words, twelve per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two  words ",
    "\tThree\vodd\fgaps\r\n",
    "a a a a",
    "a b c x a b c y b c y",
    "line\nline\n\n \n \nline \nline\r\nline",
    "École ÉCOLE İstanbul ΟΔΟΣ ß \N{KELVIN SIGN}",
    "école école İstanbul ΟΔΟΣ ß k",
    "no\xa0break\x85next\u2028line\u3000wide \xa0 \u2003  x",
    "nul\0byte \x1c\x1f \uffff e\u0301 \u0301 🎉🎉 你好，世界 مرحبا",
    "it's <|endoftext|> spelled.<|startoftext|>\nout ▁marked ▁ too",
    "#*$%&|<> " * 60,
    prose(-1, 60).upper(),
    "x" * 3_000,
    prose(-2, 60_000),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "ftp://ORG/#/es/",
    "HTTPS://A.B.Example.ORG/en/17?next=http://com/de/",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org:80/es/",
    "http://ÉÜ.com/de/é\nx",
    "http://.com/fr/",
    "http://com./fr/",
    "x://com/de",
    "http://" + "a." * 5_000 + "com/de/" + "p/" * 50_000,
]

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"_ __ row key group content place part fingerprint kept N_WORDS ids score licences pii_spans start".split(),
    "with.dot",
    "with `tick`",
]


def documents(spark, rows):
    return frame(spark, rows, "doc_id bigint, text string")


def read_texts_by_id(data_dir):
    """Return document texts keyed and ordered by id, with nulls replaced by empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_reference_query(name, data_dir):
    """Run the named reference SQL query in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def as_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def to_multiset(rows):
    return Counter(map(tuple, rows))
