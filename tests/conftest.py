"""Shared fixtures: one local Spark session and the test corpus folders.

The folder holding the corpus scales (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from voxtable.session import build_session

TABLES = ["utterances", "recordings", "frame_tracks", "speakers", "transcript_lines",
          "exclusion_lines", "generations", "bin_specs", "lexicon", "prompt_templates",
          "partner_utterances", "quality_models"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck_rows(sql: str, base_dir: str) -> list[tuple]:
    """Run SQL over the corpus tables registered as DuckDB views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()], [d[0] for d in cur.description]
