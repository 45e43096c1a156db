"""Made-up documents for the tests, with the odd rows that real tables hold."""

import random

import pyarrow.parquet as pq

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 8))) for _ in range(count)]


ODD_TEXTS = [None, "", " ", "\n\t\x0b", "one", "ONE", "a b c d", "é ß ñ", " x y", "x" * 5000, "same " * 3000,
             "tail ퟿ \U0001f600 end", "a\x00b c", "İstanbul ΑΣ ſ K", "1 2 3 ¼ ²", "it's we'll 's' don't", "a<|endoftext|>b"]


def odd_documents(spark, extra=()):
    """NULLs, empty and long texts, repeated rows, a repeated id, and columns with clashing names."""
    rows = [(i, text, f"s{i % 3}" if i % 4 else None) for i, text in enumerate([*ODD_TEXTS, *extra])]
    rows += [rows[4], (3, "another text of id three", "s1"), (None, "a text without an id", "s2")]
    return spark.createDataFrame([(*r, 1, "x", 2.0) for r in rows],
                                 "doc_id long, text string, source string, size int, key string, _row double")


def stored(base: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{base}/{name}.parquet", columns=list(columns))
    return list(zip(*[table[c].to_pylist() for c in columns]))
