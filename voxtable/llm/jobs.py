"""Jobs over the tables of a corpus folder; each is a function of ``(spark, base_dir)``.

The operators return texts, ids and spans. These jobs add what is handy to
compare two runs: counts and digests per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.llm import balanced_shards, languages, mixing, near_duplicates, piece_codec, repeated_lines, repeated_passages, secret_scan, token_files, vector_duplicates, vector_search
from voxtable.session import scratch_path
from voxtable.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files and read them back: position, length and checksum of each."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = scratch_path(spark, "token-files")
    token_files.tokenize_to_files(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds too."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def encode_and_decode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as SentencePiece ids and back."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    coded = piece_codec.round_trip(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def identify_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.LanguageModel.fit(docs.filter(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def join_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class and number of links of each document under a Jaccard similarity of 0.8 of five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, base_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur more than once in the corpus."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.octet_length("kept").cast("long").alias("n_kept"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("id") % 20 == 0)


def link_similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    network = secret_scan.train_network(secret_scan.label_candidates(docs))
    found = secret_scan.find_secrets(docs, network)
    base = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of each document when eight contiguous shards hold equally many bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = balanced_shards.balanced_shards(docs, 8, order=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _sha256(column: str) -> F.Column:
    return F.sha2(F.coalesce(F.col(column), F.lit("")), 256)
