"""Preparing a corpus for training: each stage reads what the one before it kept.

``run(spark, base_dir)`` applies the stages to the ``documents`` table. Every
stage is written to the shared scratch folder before the next one reads it, so
a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.llm import jobs, languages, mixing, near_duplicates, piece_codec, repeated_lines
from voxtable.session import materialize
from voxtable.sources.tables import read_table


def _keep_columns(docs: DataFrame, added: tuple[str, ...], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone, also where ``change`` adds columns of the same names."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in added}
    return change(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts in no language at all: empty ones, and those without letters. Others get the language found where ``lang`` is null.

    Without any label to learn from, ``lang`` stays null. Repeated rows are kept.
    """
    model = languages.LanguageModel.fit(docs)

    def identify(rows: DataFrame) -> DataFrame:
        found = languages.identify_languages(rows, model).filter(~F.col("lang_pred").eqNullSafe(languages.UNDETERMINED))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return _keep_columns(docs, ("lang_pred", "score", "lang_shares"), identify)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds too, and documents that have no line of their own but such.

    Lines under ten characters are never removed, so they don't count as a document's own
    if others went. Rows without an id stay as they are; rows that share one are one document.
    """
    own_line = F.exists(F.split("text", "\n"), lambda line: F.length(F.trim(line)) >= 10)

    def drop(rows: DataFrame) -> DataFrame:
        kept = repeated_lines.drop_repeated_lines(rows).filter((F.col("n_dropped") == 0) | own_line)
        return kept.withColumn("n_chars", F.length("text").cast("long"))
    return _keep_columns(docs, ("n_lines", "n_dropped"), drop)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id. Texts without words are alike to none."""
    return near_duplicates.keep_one_of_each_class(docs, near_duplicates.near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources meet their shares. Null is a source of its own; texts without words are left out."""
    return mixing.repeat_by_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the training ids of each document, and whether they decode to its text again. A null text has the end id alone."""
    with open(jobs.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return piece_codec.round_trip(docs, model).withColumn("restored", F.col("decoded") == F.col("text")).drop("decoded")


STAGES = [
    ("drop unknown languages", drop_unknown_languages),
    ("drop shared lines", drop_shared_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix to weights", mix_to_weights),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
