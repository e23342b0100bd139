"""Frame-track reductions and rates on small tracks built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from voxtable.functions.text import word_count

TRACK_SCHEMA = ("utt_id string, f0 array<float>, periodicity array<float>, snr_frames array<float>, "
                "c50_frames array<float>, segments array<struct<start:double,end:double>>")


def tracks(spark, rows):
    return spark.createDataFrame(rows, TRACK_SCHEMA)


def test_word_count_treats_separators_as_space(spark):
    df = spark.createDataFrame([("a\x1cb",)], "t string")
    assert df.select(word_count("t")).collect()[0][0] == 2
    assert df.select(F.size(F.split("t", " "))).collect()[0][0] == 1
