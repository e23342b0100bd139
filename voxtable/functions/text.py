"""String expressions for transcripts, file names and list lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtable.functions.measures import col_of

# White space as Python's str.split() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DOUBLED_AUDIO_PREFIX = "audio_outputs/audio_outputs/"
AUDIO_PREFIX = "audio_outputs/"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, ``\\r``, no-break spaces)."""
    return F.regexp_replace(col_of(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null text has none."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(rf"[^{WS_CLASS[1:-1]}]+")), F.lit(0)).cast("int")


def words(c: str | Column) -> Column:
    """The runs of non-white-space characters of a text, in order."""
    return F.filter(F.split(col_of(c), rf"{WS_CLASS}+"), lambda w: w != "")


def collapse_audio_prefix(c: str | Column) -> Column:
    """Replace each doubled ``audio_outputs/audio_outputs/`` prefix by a single one."""
    return F.replace(col_of(c), F.lit(DOUBLED_AUDIO_PREFIX), F.lit(AUDIO_PREFIX))


def basename(c: str | Column) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(col_of(c), "/", -1)


def drop_extension(c: str | Column) -> Column:
    """A file name without its last ``.ext``; unchanged when it has no dot after the first character."""
    return F.regexp_replace(col_of(c), r"(?<=.)\.[^.]*$", "")


def shard_stem(c: str | Column) -> Column:
    """A shard name with one trailing ``.parquet`` removed."""
    return F.regexp_replace(col_of(c), r"\.parquet$", "")


def sample_id_from_line(c: str | Column) -> Column:
    """A review-list line's sample id: after the last ``/``, up to the first ``.``."""
    return F.substring_index(basename(c), ".", 1)


def export_file_name(shard: str | Column, row_index: str | Column) -> Column:
    """``{shard stem}_row{row_index}.wav``: the name a clip is exported under."""
    return F.concat(shard_stem(shard), F.lit("_row"), col_of(row_index).cast("string"), F.lit(".wav"))
