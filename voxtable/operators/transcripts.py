"""Side files of a corpus: ``prompts.txt`` transcript lines.

Lines arrive as rows ``(source_file, line_no, line)`` (``spark.read.text``
plus the file name and a line number give the same shape), so parsing is a
projection and "the last repeat wins" is an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.functions.text import strip_ws


def parse_transcripts(lines: DataFrame) -> DataFrame:
    """``(stem, text, source_file, line_no)``, one row per stem.

    Each line is stripped of white space (spaces, tabs, ``\\r``); blank lines
    and lines without a space are skipped; the stem is before the first space
    and the text everything after it, kept exactly. For a repeated stem the line
    with the greatest ``(source_file, line_no)`` wins.
    """
    s = strip_ws("line")
    pos = F.instr(s, " ")
    parsed = (lines.select("source_file", "line_no", s.alias("__s"), pos.alias("__p"))
              .where(F.col("__p") > 0)
              .select(F.substring(F.col("__s"), F.lit(1), F.col("__p") - 1).alias("stem"),
                      F.substring(F.col("__s"), F.col("__p") + 1, F.lit(1 << 30)).alias("text"),
                      "source_file", "line_no"))
    best = F.max_by(F.struct("text", "source_file", "line_no"), F.struct("source_file", "line_no"))
    return (parsed.groupBy("stem").agg(best.alias("b"))
            .select("stem", "b.text", "b.source_file", "b.line_no"))


def read_transcript_files(spark, path: str, pattern: str = "prompts.txt") -> DataFrame:
    """Lines of every transcript file under ``path`` as ``(source_file, line_no, line)``.

    Each file is read whole (``wholetext``) so line numbers are exact; a
    transcript file is one speaker's prompt list, small by construction.
    """
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).text(path)
             .select(F.col("_metadata.file_path").alias("source_file"), "value"))
    return files.select("source_file", F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
