"""Stage 3 jobs: templates, prompts, the generation queue, generation and resume.

Every function takes ``(spark, base_dir)`` and returns a DataFrame. The
generation jobs use the built-in keyword sentence builder as their backend;
pass another factory to the operators in :mod:`voxtable.operators.generation`
to run a real model.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.functions.binning import bin_index_literal, label_at
from voxtable.operators import curate, endpoint, generation, prompts, tagging
from voxtable.operators.batches import map_batches
from voxtable.operators.contradictions import find_contradictions
from voxtable.operators.specs import read_bin_spec
from voxtable.plans.common import job_output_dir
from voxtable.plans.curation_jobs import speaker_from_shard_name
from voxtable.plans.tagging_jobs import TAG_KEYWORDS_STORED_EDGES_SQL
from voxtable.session import materialize
from voxtable.sources.shards import filter_shards, read_parquet_shards, write_parquet_shards
from voxtable.sources.tables import Corpus

DEFAULT_SETTINGS = "5f1c0a9e2b7d4c31"
BUILDER_MODEL = generation.KeywordSentenceBuilder.name


def _named(corpus: Corpus, df: DataFrame) -> DataFrame:
    return curate.attach_speaker_names(df, corpus.speakers)


def tagged_with_prompts(corpus: Corpus, spec_name: str = "preset_a", version: str = "v2",
                        single_speaker: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Utterances tagged with a stored spec, named, with a template id and rendered prompt.

    ``rows`` are the utterances wanted, by default all. Choose them first: prompts are long, and then are not moved.
    """
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    tagged = tagging.tag_stored(corpus.utterances, spec, rows=rows)
    named = tagged if single_speaker else _named(corpus, tagged)
    with_t = named.withColumn("template_id", prompts.select_template(named, version, single_speaker))
    templates = prompts.read_templates(corpus.prompt_templates)
    return with_t.withColumn("prompt", prompts.render_prompt(with_t, templates))


def with_any_prompt(df: DataFrame, templates: dict[str, str], single_speaker: bool = False) -> DataFrame:
    """``df`` with a version 1 prompt for rows whose version 2 prompt is null.

    Version 1 names noise by its signal-to-noise label, so utterances without
    an SI-SDR label are described too. Where that prompt lacks a value as well, the
    value is given as unspecified, so every row has a prompt.
    """
    plain = prompts.select_template(df, "v1", single_speaker)
    chosen = df.withColumn("template_id", F.when(F.col("prompt").isNull(), plain).otherwise(F.col("template_id")))
    return chosen.withColumn("prompt", prompts.render_prompt(chosen, templates, missing=prompts.UNSPECIFIED))


def select_template(spark: SparkSession, base_dir: str, version: str = "v2",
                    single_speaker: bool = False) -> DataFrame:
    """One of five description templates per utterance from version, speaker mode, name and accent."""
    corpus = Corpus(spark, base_dir)
    named = _named(corpus, corpus.utterances)
    return named.select("utt_id", "shard", "row_index", "speaker_name",
                        prompts.select_template(named, version, single_speaker).alias("template_id"))


def render_prompt(spark: SparkSession, base_dir: str, spec_name: str = "preset_a") -> DataFrame:
    """Every utterance's template filled with its keywords, name, gender and accent."""
    df = tagged_with_prompts(Corpus(spark, base_dir), spec_name)
    return df.select("utt_id", "shard", "row_index", "template_id", "prompt")


def pending_descriptions(spark: SparkSession, base_dir: str, settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """Utterance ids that still need a description under the given settings."""
    corpus = Corpus(spark, base_dir)
    return generation.pending_ids(corpus.utterances, corpus.generations, settings)


def collect_descriptions(spark: SparkSession, base_dir: str, settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """The corpus with each utterance's latest finished description; written as described shards."""
    corpus = Corpus(spark, base_dir)
    u = corpus.utterances
    ids = u.select("utt_id").distinct()
    desc = (generation.latest_descriptions(corpus.generations.join(ids, "utt_id", "left_semi"), settings)
            .select("utt_id", "text_description"))
    described = u.join(desc, on="utt_id", how="left").select(*u.columns, "text_description")
    path = job_output_dir(spark, "collect_descriptions")
    write_parquet_shards(described, path)
    return read_parquet_shards(spark, path, described.schema)


def describe_queue(spark: SparkSession, base_dir: str, settings: str = DEFAULT_SETTINGS,
                   spec_name: str = "preset_a") -> DataFrame:
    """Rendered prompts for every utterance still lacking a description (latest row per id)."""
    corpus = Corpus(spark, base_dir)
    latest = curate.latest_per_key(corpus.utterances)
    pending = generation.pending_rows(latest, corpus.generations, settings)
    return tagged_with_prompts(corpus, spec_name, rows=pending).select("utt_id", "template_id", "prompt")


def requeue_changed_descriptions(spark: SparkSession, base_dir: str, old_spec: str = "preset_a", new_spec: str = "preset_b",
                                 settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """Keywords of described utterances that differ between two bin specs, one row for each.

    Compared are the measures without groups that have stored edges in both
    specs, on each utterance's latest annotation. The utterances found are
    written once each as the queue of the next generation run.
    """
    corpus = Corpus(spark, base_dir)
    old, new = (read_bin_spec(corpus.bin_specs.where("group_value IS NULL AND edges IS NOT NULL"), name)
                for name in (old_spec, new_spec))
    described = generation.finished_keys(corpus.generations, settings)
    latest = curate.latest_per_key(corpus.utterances.join(described, "utt_id", "left_semi"))

    def label(entry):
        return label_at(bin_index_literal(entry.source_column, entry.edges), entry.labels)

    labels = [F.struct(F.lit(m).alias("measure"), label(old.get(m)).alias("old_label"), label(new.get(m)).alias("new_label"))
              for m in old.measures() if new.get(m)]
    if not labels:
        raise ValueError(f"bin specs {old_spec!r} and {new_spec!r} share no measure with stored edges")
    changed = latest.select("utt_id", F.inline(F.array(*labels))).where("old_label <> new_label")
    out_dir = job_output_dir(spark, "requeue_changed_descriptions")
    changed.write.parquet(f"{out_dir}/changes")
    changes = spark.read.schema(changed.schema).parquet(f"{out_dir}/changes")
    changes.select("utt_id", F.lit(settings).alias("settings_hash")).distinct().write.parquet(f"{out_dir}/queue")
    return changes


def verify_descriptions(spark: SparkSession, base_dir: str, spec_name: str = "preset_a", settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """Finished descriptions that say the opposite of a keyword, one row for each wrong label.

    Keywords are those of each utterance's latest annotation. The utterances found
    are written once each as the queue of the next generation run.
    """
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    checked = {m: spec.labels(m) for m in ("reverberation", "sdr_noise", "speech_monotony", "speaking_rate", "pitch")}
    described = generation.latest_descriptions(corpus.generations, settings).select("utt_id", "text_description")
    tagged = curate.latest_per_key(tagging.tag_stored(corpus.utterances, spec)).select("utt_id", *checked)
    wrong = find_contradictions(tagged.join(described, "utt_id"), checked)
    out_dir = job_output_dir(spark, "verify_descriptions")
    wrong.write.parquet(f"{out_dir}/contradictions")
    found = spark.read.schema(wrong.schema).parquet(f"{out_dir}/contradictions")
    found.select("utt_id", F.lit(settings).alias("settings_hash")).distinct().write.parquet(f"{out_dir}/queue")
    return found


def _builder_factory(spec, settings):
    noise = spec.get("sdr_noise") or spec.get("noise")
    reverb = spec.get("reverberation")
    noise_labels = noise.labels if noise else []
    reverb_labels = reverb.labels if reverb else []

    def factory():
        return generation.KeywordSentenceBuilder(noise_labels, reverb_labels, settings)
    return factory


GEN_INPUTS = ["utt_id", "prompt", "speaker_name", "gender", "pitch", "speaking_rate",
              "speech_monotony", "reverberation", "noise", "sdr_noise"]


def describe_utterances(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                        settings: str = DEFAULT_SETTINGS, batch_size: int = 1024) -> DataFrame:
    """Stage 3: template, prompt and one generated description per utterance; described shards written."""
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    templates = prompts.read_templates(corpus.prompt_templates)
    df = with_any_prompt(tagged_with_prompts(corpus, spec_name), templates)
    out = map_batches(df, generation.description_column(_builder_factory(spec, settings)), [T.StructField("text_description", T.StringType())],
                      input_columns=[c for c in GEN_INPUTS if c in df.columns], batch_size=batch_size)
    out = out.withColumn("text_description", generation.strip_prompt("text_description", "prompt"))
    path = job_output_dir(spark, "describe_utterances")
    write_parquet_shards(out, path)
    return read_parquet_shards(spark, path, out.schema)


def describe_per_speaker(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                         settings: str = DEFAULT_SETTINGS, pattern: str = "*_voice_*.parquet") -> DataFrame:
    """Stage 3 over per-speaker shards: named v2 prompts from the speaker parsed off the shard name.

    One described output per speaker (``{id}_{name}.parquet``), in one job.
    """
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    u = filter_shards(corpus.utterances, pattern)
    parsed = speaker_from_shard_name(F.col("shard"))
    tagged = tagging.tag_stored(u, spec).withColumns({
        "speaker_shard": parsed["new_shard"], "speaker_name": parsed["voice_name"]})
    with_t = tagged.withColumn("template_id", F.lit("named_v2"))
    templates = prompts.read_templates(corpus.prompt_templates)
    df = with_any_prompt(with_t.withColumn("prompt", prompts.render_prompt(with_t, templates)), templates, single_speaker=True)
    out = map_batches(df, generation.description_column(_builder_factory(spec, settings)), [T.StructField("text_description", T.StringType())],
                      input_columns=[c for c in GEN_INPUTS if c in df.columns], batch_size=1024)
    out = out.withColumn("text_description", generation.strip_prompt("text_description", "prompt"))
    path = job_output_dir(spark, "describe_per_speaker")
    write_parquet_shards(out, path, shard_col="speaker_shard")
    return read_parquet_shards(spark, path, out.schema)


def describe_remote_endpoint(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                             settings: str = DEFAULT_SETTINGS, max_concurrency: int = 500) -> DataFrame:
    """Stage 3 through an endpoint client: one request for each utterance, five attempts five seconds apart.

    The client here is the in-process sentence builder, which reads the keywords
    out of the prompt; give :func:`voxtable.operators.endpoint.send_requests` an
    HTTP client factory to call a served model. Answers are saved as they
    come; the result has one row for each utterance, with the reason where it has no description.
    """
    corpus = Corpus(spark, base_dir)
    builder = _builder_factory(read_bin_spec(corpus.bin_specs, spec_name), settings)
    templates = prompts.read_templates(corpus.prompt_templates)
    latest = curate.latest_per_key(corpus.utterances)
    requests = with_any_prompt(tagged_with_prompts(corpus, spec_name, rows=latest), templates).select("utt_id", "prompt")

    def client_factory():
        b = builder()
        return lambda r: b.describe({"utt_id": r["utt_id"], "prompt": r["prompt"]} | prompts.read_prompt(r["prompt"], templates))
    return describe_over_endpoint(requests, client_factory, job_output_dir(spark, "describe_remote_endpoint"), max_open=max_concurrency)


def describe_over_endpoint(requests: DataFrame, client_factory: Callable[[], endpoint.Client], folder: str, runs: int = 1, **options) -> DataFrame:
    """Send ``requests`` (``utt_id``, ``prompt``) in up to ``runs`` runs, and return what each of them brought.

    A later call with the same ``folder`` goes on where this one ended.
    """
    requests = materialize(requests, "endpoint-requests")
    for _ in range(runs):
        if not endpoint.send_requests(requests, client_factory, f"{folder}/answers", **options):
            break
    return endpoint.request_results(requests, f"{folder}/answers")


def describe_until_complete(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                            settings: str = DEFAULT_SETTINGS, max_rounds: int = 3,
                            n_chunks: int = 4) -> DataFrame:
    """Describe and resume until every utterance has a description, retrying a bounded number of rounds.

    Earlier results (the ``generations`` table) count as finished; new results
    are appended to a results folder in chunks. Returns the corpus with the
    latest description per utterance (null for rows that never succeeded).
    """
    corpus = Corpus(spark, base_dir)
    spec = read_bin_spec(corpus.bin_specs, spec_name)
    templates = prompts.read_templates(corpus.prompt_templates)
    df = with_any_prompt(tagged_with_prompts(corpus, spec_name, rows=curate.latest_per_key(corpus.utterances)), templates)
    results_path = job_output_dir(spark, "describe_until_complete") + "/results"
    factory = _builder_factory(spec, settings)
    inputs = [c for c in GEN_INPUTS if c in df.columns]
    generation.run_until_complete(
        df.select(*inputs), corpus.utterances, corpus.generations,
        lambda chunk: generation.generate(chunk, factory, BUILDER_MODEL, settings, 256, inputs),
        results_path, settings, max_rounds, n_chunks)
    done = corpus.generations.unionByName(generation.read_results(spark, results_path))
    desc = generation.latest_descriptions(done, settings).select("utt_id", "text_description")
    u = corpus.utterances
    return u.join(desc, on="utt_id", how="left").select(*u.columns, "text_description")


CHAT_FORMAT = "<|user|>\n{content}\n<|assistant|>\n"


def read_tokenizer(path: str | None = None) -> str:
    """A ``tokenizers`` file; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenize_prompts(spark: SparkSession, base_dir: str, spec_name: str = "preset_a",
                     chat_format: str = CHAT_FORMAT, tokenizer_file: str | None = None) -> DataFrame:
    """Each rendered prompt as one user chat message, formatted and tokenised to input ids.

    ``tokenizer_file`` is read by :func:`read_tokenizer`.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    df = tagged_with_prompts(Corpus(spark, base_dir), spec_name)
    head, tail = chat_format.split("{content}")
    chat = df.select("utt_id", "prompt", prompts.chat_messages("prompt").alias("messages"),
                     F.concat(F.lit(head), F.col("prompt"), F.lit(tail)).alias("chat_text"))

    def factory():
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer)

        def fn(pdf):
            texts = pdf["chat_text"].tolist()
            ids = [None if t is None else e.ids for t, e in
                   zip(texts, tok.encode_batch([t or "" for t in texts]))]
            return pd.DataFrame({"input_ids": ids})
        return fn

    return map_batches(chat, factory, [T.StructField("input_ids", T.ArrayType(T.IntegerType()))],
                       input_columns=["chat_text"], batch_size=256)


def count_text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user batch function over the corpus: token counts of each transcript, tokenizer loaded once per worker."""
    u = Corpus(spark, base_dir).utterances.select("utt_id", "shard", "row_index", "text")
    tokenizer = read_tokenizer()

    def factory():
        from tokenizers import Tokenizer

        tok = Tokenizer.from_str(tokenizer)

        def fn(pdf):
            texts = pdf["text"].tolist()
            enc = tok.encode_batch([t or "" for t in texts])
            return pd.DataFrame({"n_tokens": [None if t is None else len(e.ids) for t, e in zip(texts, enc)]})
        return fn

    return map_batches(u, factory, [T.StructField("n_tokens", T.IntegerType())],
                       input_columns=["text"], batch_size=512)


def description_coverage_by_split(spark: SparkSession, base_dir: str,
                                  settings: str = DEFAULT_SETTINGS) -> DataFrame:
    """Progress of stage 3 per dataset and split: distinct utterances, how many are described, the share.

    An utterance is described when a non-empty description exists for it
    under the settings; ids are counted once however often they repeat.
    """
    corpus = Corpus(spark, base_dir)
    done = generation.finished_keys(corpus.generations, settings).withColumn("__done", F.lit(True))
    ids = corpus.utterances.select("dataset", "split", "utt_id").distinct()
    joined = ids.join(done, on="utt_id", how="left")
    return (joined.groupBy("dataset", "split")
            .agg(F.count(F.lit(1)).alias("n_utterances"), F.count("__done").alias("n_described"))
            .withColumn("share_described", F.col("n_described") / F.col("n_utterances")))


def stale_generations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished generations whose utterance id no longer exists in the corpus, per setting and model."""
    corpus = Corpus(spark, base_dir)
    ids = corpus.utterances.select("utt_id").distinct()
    stale = corpus.generations.join(ids, on="utt_id", how="left_anti")
    return (stale.groupBy("settings_hash", "model")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("utt_id").alias("n_ids")))


# DuckDB statements of what these jobs return, over the corpus tables
# registered as views under their names.

def _replace_chain(body: str, names=prompts.PLACEHOLDERS) -> str:
    """Nested SQL replacing each used ``[name]`` in ``body`` (a null used value nulls the prompt)."""
    expr = body
    for n in names:
        expr = f"CASE WHEN contains({body}, '[{n}]') THEN replace({expr}, '[{n}]', {n}) ELSE {expr} END"
    return expr


SPEAKER_NAMES_SQL = """
SELECT CAST(speaker_id AS VARCHAR) AS k, min(trim(name)) AS speaker_name
FROM speakers WHERE trim(name) <> '' GROUP BY 1
"""

TEMPLATE_CHOICE_SQL = """CASE WHEN speaker_name IS NOT NULL THEN 'named_v2'
     WHEN accent IS NOT NULL AND accent NOT IN ('Unindentified', 'Unidentified') THEN 'accent_v2'
     ELSE 'anonymous_v2' END"""

SELECT_TEMPLATE_SQL = """
WITH n AS (""" + SPEAKER_NAMES_SQL + """),
t AS (SELECT u.*, n.speaker_name FROM utterances u LEFT JOIN n ON CAST(u.speaker_id AS VARCHAR) = n.k)
SELECT utt_id, shard, row_index, speaker_name, """ + TEMPLATE_CHOICE_SQL + """ AS template_id FROM t
"""

RENDERED_SQL = """
WITH tagged AS (""" + TAG_KEYWORDS_STORED_EDGES_SQL + """),
n AS (""" + SPEAKER_NAMES_SQL + """),
t AS (SELECT tagged.*, n.speaker_name FROM tagged LEFT JOIN n ON CAST(tagged.speaker_id AS VARCHAR) = n.k),
c AS (SELECT t.*, """ + TEMPLATE_CHOICE_SQL + """ AS template_id FROM t),
b AS (SELECT c.*, p.body FROM c JOIN prompt_templates p USING (template_id))
SELECT utt_id, shard, row_index, annotated_at, template_id, """ + _replace_chain("body") + """ AS prompt FROM b
"""

RENDER_PROMPT_SQL = "SELECT utt_id, shard, row_index, template_id, prompt FROM (" + RENDERED_SQL + ")"

FINISHED_IDS_SQL = """
SELECT utt_id FROM generations
WHERE settings_hash = '5f1c0a9e2b7d4c31' AND text_description IS NOT NULL
  AND regexp_replace(text_description, '^\\s+|\\s+$', '', 'g') <> ''
"""

PENDING_DESCRIPTIONS_SQL = ("SELECT DISTINCT utt_id FROM utterances WHERE utt_id NOT IN ("
                            + FINISHED_IDS_SQL + ")")

COLLECT_DESCRIPTIONS_SQL = """
WITH g AS (SELECT utt_id, arg_max(text_description, (finished_at, text_description)) AS text_description
           FROM generations WHERE settings_hash = '5f1c0a9e2b7d4c31' AND text_description IS NOT NULL
             AND regexp_replace(text_description, '^\\s+|\\s+$', '', 'g') <> ''
           GROUP BY utt_id)
SELECT u.*, g.text_description FROM utterances u LEFT JOIN g ON u.utt_id = g.utt_id
"""

DESCRIBE_QUEUE_SQL = """
WITH r AS (""" + RENDERED_SQL + """),
p AS (""" + PENDING_DESCRIPTIONS_SQL + """),
k AS (SELECT utt_id, max((annotated_at, shard, row_index)) AS k FROM r WHERE utt_id IN (SELECT utt_id FROM p)
      GROUP BY utt_id)
SELECT DISTINCT r.utt_id, r.template_id, r.prompt FROM r JOIN k
  ON r.utt_id = k.utt_id AND (r.annotated_at, r.shard, r.row_index) = k.k
"""

DESCRIPTION_COVERAGE_BY_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT dataset, split, utt_id FROM utterances),
done AS (SELECT DISTINCT utt_id FROM (""" + FINISHED_IDS_SQL + """))
SELECT dataset, split, count(*) AS n_utterances, count(done.utt_id) AS n_described,
       count(done.utt_id) / count(*) AS share_described
FROM ids LEFT JOIN done USING (utt_id) GROUP BY dataset, split
"""

STALE_GENERATIONS_SQL = """
SELECT settings_hash, model, count(*) AS n_rows, count(DISTINCT utt_id) AS n_ids
FROM generations WHERE utt_id NOT IN (SELECT utt_id FROM utterances) GROUP BY ALL
"""

REQUEUE_CHANGED_DESCRIPTIONS_SQL = """
WITH d AS (SELECT DISTINCT utt_id FROM generations WHERE settings_hash = '5f1c0a9e2b7d4c31'
             AND text_description IS NOT NULL AND regexp_replace(text_description, '^\\s+|\\s+$', '', 'g') <> ''),
u AS (SELECT * FROM utterances SEMI JOIN d USING (utt_id)
      QUALIFY row_number() OVER (PARTITION BY utt_id ORDER BY annotated_at DESC, shard DESC, row_index DESC) = 1),
x AS (SELECT utt_id, unnest([{'measure': 'noise', 'v': snr}, {'measure': 'reverberation', 'v': c50},
                             {'measure': 'speech_monotony', 'v': utterance_pitch_std}], recursive := true) FROM u),
s AS (SELECT spec_name, measure, edges, labels FROM bin_specs WHERE group_value IS NULL AND edges IS NOT NULL),
l AS (SELECT utt_id, x.measure, spec_name,
        labels[len(list_filter(edges[2:len(edges) - 1], lambda e: e < CAST(v AS DOUBLE))) + 1] AS label
      FROM x JOIN s ON s.measure = x.measure WHERE isfinite(v))
SELECT a.utt_id, a.measure, a.label AS old_label, b.label AS new_label
FROM l a JOIN l b ON a.utt_id = b.utt_id AND a.measure = b.measure
WHERE a.spec_name = 'preset_a' AND b.spec_name = 'preset_b' AND a.label <> b.label
"""
