"""Description prompts: choosing a template per row and filling its placeholders.

Templates are a handful of rows, so each body is split once on the driver
into literal text and placeholders; the prompt is then a ``concat`` of
literals and columns inside one projection. ``concat`` is null when any part is
null, which is exactly the rule that a null placeholder value voids a prompt.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder names a template may use: keyword columns plus speaker facts.
PLACEHOLDERS = ("speaker_name", "gender", "accent", "pitch", "speaking_rate", "noise",
                "reverberation", "speech_monotony", "sdr_noise", "pesq_speech_quality")

# Written in place of a value that a row lacks, where every row must have a prompt.
UNSPECIFIED = "unspecified"

# Accent values that mean "unknown" (both spellings occur in corpora).
UNKNOWN_ACCENTS = ("Unindentified", "Unidentified")


def select_template(df: DataFrame, version: str = "v2", single_speaker: bool = False,
                    name_col: str = "speaker_name", accent_col: str = "accent") -> Column:
    """Template id per row; the first matching rule wins.

    Single speaker or a mapped name: ``named_<version>``; v2 with a known
    accent: ``accent_v2``; v2: ``anonymous_v2``; otherwise ``anonymous_v1``.
    """
    named = F.lit(f"named_{version}")
    if single_speaker:
        return named
    has_name = F.col(name_col).isNotNull() if name_col in df.columns else F.lit(False)
    expr = F.when(has_name, named)
    if version == "v2":
        accent = F.col(accent_col).cast("string") if accent_col in df.columns else F.lit(None)
        known = accent.isNotNull() & ~accent.isin(list(UNKNOWN_ACCENTS))
        expr = expr.when(known, F.lit("accent_v2")).otherwise(F.lit("anonymous_v2"))
    else:
        expr = expr.otherwise(F.lit("anonymous_v1"))
    return expr


def split_template(body: str, names: Sequence[str] = PLACEHOLDERS) -> list[tuple[str, str]]:
    """A body as ``[("lit", text) | ("col", name)]``; only known ``[name]`` tokens are placeholders."""
    pattern = re.compile(r"\[(" + "|".join(re.escape(n) for n in names) + r")\]")
    parts, pos = [], 0
    for m in pattern.finditer(body):
        if m.start() > pos:
            parts.append(("lit", body[pos:m.start()]))
        parts.append(("col", m.group(1)))
        pos = m.end()
    if pos < len(body):
        parts.append(("lit", body[pos:]))
    return parts


def template_expr(parts: list[tuple[str, str]], available: Sequence[str], missing: str | None = None) -> Column:
    """The prompt for one template: literals and columns concatenated (null if any used value is and ``missing`` is not given)."""
    pieces = []
    for kind, value in parts:
        if kind == "lit":
            pieces.append(F.lit(value))
        elif value in available:
            pieces.append(F.coalesce(F.col(value).cast("string"), F.lit(missing)))
        else:
            pieces.append(F.lit(missing).cast("string"))
    return F.concat(*pieces) if pieces else F.lit("")


def read_templates(templates: DataFrame) -> dict[str, str]:
    """Bodies by template id, from a table written by hand."""
    return {r["template_id"]: r["body"] for r in templates.select("template_id", "body").collect()}


def render_prompt(df: DataFrame, templates: dict[str, str], template_col: str = "template_id",
                  names: Sequence[str] = PLACEHOLDERS, missing: str | None = None) -> Column:
    """Prompt column: each row's template with its placeholders replaced by the row's values.

    A null value voids the prompt, unless ``missing`` is given, which then stands in its place.
    """
    expr = None
    for tid, body in templates.items():
        branch = template_expr(split_template(body, names), df.columns, missing)
        cond = F.col(template_col) == F.lit(tid)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr if expr is not None else F.lit(None).cast("string")


@lru_cache
def prompt_pattern(body: str) -> tuple[list[str], re.Pattern]:
    """Placeholders of a template, and a pattern that finds their values in its prompts.

    Each value ends where the text after it first occurs. The pattern never goes
    back on that, so a prompt of another template is told apart in one pass.
    """
    parts = split_template(body)
    pattern, names = "", [value for kind, value in parts if kind == "col"]
    for i, (kind, value) in enumerate(parts):
        if kind == "col":
            after = parts[i + 1][1] if i + 1 < len(parts) and parts[i + 1][0] == "lit" else ""
            pattern += f"(?>(.*?){re.escape(after)})" if i + 2 < len(parts) else f"(.*?){re.escape(after)}"
        elif i == 0:
            pattern += re.escape(value)
    return names, re.compile(pattern, re.DOTALL)


def read_prompt(prompt: str, templates: dict[str, str]) -> dict[str, str]:
    """The values that a rendered prompt holds, by placeholder; empty if it comes from none of the templates.

    Unspecified values are left out.
    """
    for body in templates.values():
        names, pattern = prompt_pattern(body)
        if found := pattern.fullmatch(prompt):
            return {k: v for k, v in zip(names, found.groups()) if v != UNSPECIFIED}
    return {}


def chat_messages(prompt: str | Column) -> Column:
    """The prompt wrapped as one user message: ``array<struct<role, content>>``."""
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    return F.array(F.struct(F.lit("user").alias("role"), p.alias("content")))
