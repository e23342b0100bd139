"""Removing lines that many documents share, such as menus, notices and licence headers.

A line counts by its key: white space stripped at both ends and ASCII letters
in lower case. Keys are exploded once per document, counted over distinct
documents, and looked up again by hash; what comes back to a document is the
short list of its keys to drop, never its lines. The first document (smallest
id) that holds a shared line keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import mapped, prepare_session
from voxtable.operators.lookup import derived_lookup
from voxtable.session import materialize


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the line's key; None for keys of fewer than ``min_chars`` characters."""
    key = line.strip().lower()  # of bytes: ASCII white space and letters only
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_docs`` documents or more.

    Adds ``n_lines`` (before) and ``n_dropped``. Lines stay in their order. A
    null or empty text has one empty line and stays as it is. Rows that share
    an id are one document and lose the same lines; rows without an id are
    left alone and don't count.
    """
    prepare_session(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc", "line"])

    chosen = docs.select(F.col(id_column).cast("long"), text_column).dropna()
    lines = materialize(chosen.mapInArrow(keys, "doc long, line binary").distinct(), "line-keys")
    shared = (lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
              .filter(F.col("n") >= min_docs).select("line", "first"))
    extra = lines.join(derived_lookup(shared, "shared-lines"), "line").filter("doc <> first")
    drops = derived_lookup(extra.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list("line").alias("__lines")), "dropped-lines")

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        texts, before, dropped = [], [], []
        for text, gone in zip(part.column(text_column), part.column("__lines")):
            text = text.as_py()
            n, kept = (text or "").count("\n") + 1, None
            if gone.is_valid and text:
                gone = set(gone.as_py())
                kept = [line for line in text.encode().split(b"\n") if line_key(line, min_chars) not in gone]
            texts.append(text if kept is None else b"\n".join(kept).decode())
            before.append(n)
            dropped.append(0 if kept is None else n - len(kept))
        return [pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]

    joined = docs.join(drops, F.col(id_column).cast("long") == F.col("__doc"), "left")
    return mapped(joined, f"`{text_column}` string, n_lines long, n_dropped long", cut, ("__doc", "__lines"), text_column)
