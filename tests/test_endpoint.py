"""Runs over a made-up endpoint that fails: what is asked, what is saved, and what is asked again."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voxtable.operators import endpoint
from voxtable.session import scratch_path

ROWS = [(f"u{i}", None if i % 7 == 3 else f"prompt {i}") for i in range(40)]


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(ROWS, "utt_id string, prompt string")


def client(log: str, failures):
    """A made-up client that notes its calls; the first ``failures(utt_id)`` of them fail."""
    def factory():
        def call(request):
            with open(log, "a") as f:
                f.write(request["utt_id"] + "\n")
            if request["call"] <= failures(request["utt_id"]):
                raise ConnectionError("temporarily unavailable")
            return "Take " + request["utt_id"]
        return call
    return factory


def results(requests, path):
    return {r["utt_id"]: (r["text_description"], r["problem"], r["run"], r["n_calls"]) for r in endpoint.request_results(requests, path).collect()}


def test_failed_requests_stop_no_others_and_are_taken_up_again(spark, requests, tmp_path):
    log, path = str(tmp_path / "calls"), scratch_path(spark, "answers")
    factory = client(log, lambda u: int(u[-1]) if u[-1] in "249" else 0)
    sent = [endpoint.send_requests(requests, factory, path, attempts=5, pause_s=0, chunk_rows=15) for _ in range(3)]
    failed_first = [u for u, p in ROWS if p and u[-1] == "9"]
    assert sent == [sum(p is not None for _, p in ROWS), len(failed_first), 0]
    want = {}
    for utt_id, prompt in ROWS:
        calls = 1 + (int(utt_id[-1]) if utt_id[-1] in "249" else 0)
        want[utt_id] = ("Take " + utt_id, None, 2 if calls > 5 else 1, calls) if prompt else (None, "missing_keyword", None, 0)
    assert results(requests, path) == want
    assert Counter(open(log).read().split()) == Counter({u: n for u, (_, _, _, n) in want.items() if n})


def test_a_request_that_always_fails_is_reported(spark, requests):
    path = scratch_path(spark, "answers")
    endpoint.send_requests(requests, client("/dev/null", lambda u: 99 if u == "u5" else 0), path, attempts=2, pause_s=0)
    found = results(requests, path)
    assert found["u5"] == (None, "ConnectionError: temporarily unavailable", None, 2) and found["u6"][0] == "Take u6"


class Stopped(BaseException):
    """Made up for the test: ends the task as a lost machine would."""


def test_a_stopped_run_goes_on_without_asking_again(spark, requests, tmp_path):
    log, path = str(tmp_path / "calls"), scratch_path(spark, "answers")

    def stops(utt_id):
        if utt_id == last:
            raise Stopped
        return 0

    chunk = F.pmod(F.xxhash64("utt_id"), F.lit(4))
    last = requests.where("prompt IS NOT NULL").orderBy(chunk.desc(), "utt_id").first()["utt_id"]
    with pytest.raises(Exception, match="Stopped"):
        endpoint.send_requests(requests, client(log, stops), path, chunk_rows=9)
    saved = {r["utt_id"] for r in endpoint.read_answers(spark, path).collect()}
    assert saved and last not in saved
    again = str(tmp_path / "again")
    endpoint.send_requests(requests, client(again, lambda u: 0), path, chunk_rows=9)
    assert set(open(again).read().split()) == {u for u, p in ROWS if p} - saved
    assert all(text or problem == "missing_keyword" for text, problem, _, _ in results(requests, path).values())


def test_endpoint_calls_never_exceed_the_limit(spark, tmp_path):
    log = str(tmp_path / "calls")

    def client():
        def call(request):
            start = time.time()
            time.sleep(0.05)
            with open(log, "a") as f:
                f.write(f"{start} {time.time()}\n")
            return request["prompt"]
        return call

    prompts = spark.range(60).select(F.col("id").cast("string").alias("utt_id"), F.lit("made-up prompt").alias("prompt"))
    endpoint.send_requests(prompts, client, scratch_path(spark, "answers"), max_open=3, chunk_rows=25)
    calls = [tuple(map(float, line.split())) for line in open(log)]
    assert len(calls) == 60
    assert max(sum(a <= start < b for a, b in calls) for start, _ in calls) <= 3


def test_a_long_queue_is_sent_in_a_bounded_number_of_chunks(spark, requests, monkeypatch):
    monkeypatch.setattr(endpoint, "MOST_CHUNKS", 3)
    path, real, reads = scratch_path(spark, "answers"), endpoint.map_batches, []

    def noted(part, *args, **options):
        reads.append(set(part.inputFiles()))
        return real(part, *args, **options)

    monkeypatch.setattr(endpoint, "map_batches", noted)
    assert endpoint.send_requests(requests, client("/dev/null", lambda u: 0), path, chunk_rows=1) == 34
    assert endpoint.read_answers(spark, path).count() == 34
    assert len(reads) == 3
    assert all("chunk=" in file for files in reads for file in files)
