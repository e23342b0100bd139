"""Text side files of a corpus: speaker lists, review lists and bin-spec JSON files.

Each reader turns files into the same row shapes the corpus tables use, so
the operators downstream do not care where the rows came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtable.functions.text import strip_ws

# Keys of bin-spec JSON files: keyword -> (edges key, labels key), with the
# edges keys for pitch given per gender.
SPEC_FILE_KEYS = {
    "pitch": (None, "speaker_level_pitch_bins"),
    "speaking_rate": ("speaking_rate", "speaker_rate_bins"),
    "noise": ("noise", "snr_bins"),
    "reverberation": ("reverberation", "reverberation_bins"),
    "speech_monotony": ("speech_monotony", "utterance_level_std"),
    "sdr_noise": ("si-sdr", "sdr_bins"),
    "pesq_speech_quality": ("pesq", "pesq_bins"),
}
PITCH_EDGE_KEYS = {"male": "pitch_bins_male", "female": "pitch_bins_female"}
SPEC_SOURCES = {"pitch": "utterance_pitch_mean", "speaking_rate": "speaking_rate", "noise": "snr",
                "reverberation": "c50", "speech_monotony": "utterance_pitch_std",
                "sdr_noise": "si_sdr", "pesq_speech_quality": "pesq"}


def read_speaker_file(spark: SparkSession, path: str, sep: str = "|", id_position: int = 0,
                      gender_position: int = 1, header: bool = True) -> DataFrame:
    """``(speaker_id, gender_code)`` from a pipe- or tab-separated speaker list.

    Fields are trimmed (headers may be space-padded), malformed lines are
    dropped, and ids that are not integers are left out.
    """
    raw = (spark.read.option("sep", sep).option("header", str(header).lower())
           .option("mode", "DROPMALFORMED").csv(path))
    cols = raw.columns
    ident = strip_ws(F.col(f"`{cols[id_position]}`"))
    return (raw.select(ident.alias("__id"), strip_ws(F.col(f"`{cols[gender_position]}`")).alias("gender_code"))
            .where(F.col("__id").rlike("^[0-9]+$"))
            .select(F.col("__id").cast("long").alias("speaker_id"), "gender_code"))


def read_review_lists(spark: SparkSession, folder: str, pattern: str = "*bad_sample*") -> DataFrame:
    """``(list_file, line_no, line)`` for every review list under ``folder`` whose name matches."""
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).text(folder)
             .select(F.col("_metadata.file_path").alias("list_file"), "value"))
    return files.select("list_file", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "list_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_spec_files(spark: SparkSession, spec_name: str, labels_path: str | None = None,
                    edges_path: str | None = None) -> DataFrame:
    """A spec table from JSON objects of labels and edges (key -> list); missing edges mean "fit"."""
    def load(path: str | None) -> DataFrame | None:
        if path is None:
            return None
        obj = spark.read.option("multiLine", "true").json(path)
        keys = obj.columns
        return obj.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(k) for k in keys]),
            F.array(*[F.col(f"`{k}`").cast("array<string>") for k in keys]))).alias("key", "value"))

    labels, edges = load(labels_path), load(edges_path)
    rows = []
    for measure, (edge_key, label_key) in SPEC_FILE_KEYS.items():
        groups = PITCH_EDGE_KEYS if measure == "pitch" else {None: edge_key}
        for group, key in groups.items():
            rows.append((measure, group, SPEC_SOURCES[measure], key, label_key))
    plan = spark.createDataFrame(rows, "measure string, group_value string, source_column string, "
                                       "edge_key string, label_key string")
    if labels is not None:
        plan = plan.join(labels.select(F.col("key").alias("label_key"), F.col("value").alias("labels")),
                         on="label_key", how="inner")
    else:
        plan = plan.withColumn("labels", F.lit(None).cast("array<string>"))
    if edges is not None:
        plan = plan.join(edges.select(F.col("key").alias("edge_key"),
                                      F.col("value").cast("array<double>").alias("edges")),
                         on="edge_key", how="left")
    else:
        plan = plan.withColumn("edges", F.lit(None).cast("array<double>"))
    return plan.select(F.lit(spec_name).alias("spec_name"), "measure", "group_value", "source_column",
                       "edges", "labels").where(F.col("labels").isNotNull())


def write_spec_files(spec: DataFrame, edges_path: str) -> None:
    """Save a spec's edges as one JSON object (key -> list of edges), in the file-key names."""
    keyed = spec.where(F.col("edges").isNotNull()).select(
        F.when((F.col("measure") == "pitch") & (F.col("group_value") == "male"), F.lit(PITCH_EDGE_KEYS["male"]))
        .when((F.col("measure") == "pitch") & (F.col("group_value") == "female"), F.lit(PITCH_EDGE_KEYS["female"]))
        .otherwise(F.element_at(F.create_map(*[x for m, (e, _) in SPEC_FILE_KEYS.items() if e
                                               for x in (F.lit(m), F.lit(e))]), F.col("measure"))).alias("key"),
        "edges")
    (keyed.where(F.col("key").isNotNull()).agg(F.map_from_entries(F.collect_list(F.struct("key", "edges"))).alias("m"))
     .select(F.to_json("m").alias("value")).coalesce(1).write.mode("errorifexists").text(edges_path))


def scan_split_folder(spark: SparkSession, path: str, dataset: str, config: str = "default",
                      splits: str = "all") -> DataFrame:
    """Rows of chosen splits from a folder written per (dataset, config, split), read with partition pruning."""
    df = spark.read.option("basePath", path).parquet(path).where(
        (F.col("dataset") == dataset) & (F.col("config") == config))
    if splits == "all":
        return df
    names = splits.split("+")
    rows = df.where(F.col("split").isin(names))
    found = {r[0] for r in rows.select("split").distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"dataset {dataset!r} config {config!r} has no split named {missing}")
    return rows

