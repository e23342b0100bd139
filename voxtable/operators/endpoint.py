"""Describing prompts over a model endpoint that may fail, with every answer saved.

Requests are sent in chunks. When a chunk is through, its answers and failures are
appended to a table, so a stopped run loses the chunk at hand at most, and the next
run asks only for what is still unanswered. Reading the table makes no calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtable.operators.batches import map_batches
from voxtable.operators.generation import strip_prompt
from voxtable.operators.layout import parallelism
from voxtable.session import materialize, path_exists

ANSWER_SCHEMA = "utt_id string, text_description string, problem string, run int, n_calls int, finished_at timestamp_ntz"
REPLY_FIELDS = [T.StructField("text_description", T.StringType()), T.StructField("problem", T.StringType()), T.StructField("n_calls", T.IntegerType())]
MISSING_KEYWORD = "missing_keyword"
MOST_CHUNKS = 100

# A client is called with ``utt_id``, ``prompt`` and ``call``, the number of this call for the utterance over all runs.
Client = Callable[[dict], str]


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """All answers and failures saved so far, one row for each request and run."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path)


def ask(client: Client, request: dict, attempts: int, pause_s: float) -> tuple[str | None, str | None, int]:
    """The answer, else what went wrong, and the number of calls made."""
    for i in range(1, attempts + 1):
        try:
            return client(request | {"call": request["call"] + i}), None, i
        except Exception as e:  # the endpoint's failure; the next run tries again
            problem = f"{type(e).__name__}: {e}"[:300]
            if i < attempts:
                time.sleep(pause_s)
    return None, problem, attempts


def send_requests(requests: DataFrame, client_factory: Callable[[], Client], path: str, max_open: int = 500,
                  attempts: int = 5, pause_s: float = 5.0, chunk_rows: int = 20_000) -> int:
    """One run over all requests that have no answer in ``path`` yet; returns how many were sent.

    ``requests`` has one row for each ``utt_id``, with its ``prompt``. Null
    prompts are not sent. At most ``max_open`` calls are open at a time over the
    whole run: its tasks share them. A request is tried ``attempts``
    times; if all fail, the others go on and the next run takes it up again.
    Chunks have about ``chunk_rows`` requests; those of very long queues have more, so that there are ``MOST_CHUNKS`` at most.
    """
    spark = requests.sparkSession
    saved = read_answers(spark, path)
    run = (saved.agg(F.max("run")).first()[0] or 0) + 1
    known = saved.groupBy("utt_id").agg(F.sum("n_calls").cast("int").alias("call"), F.max(F.col("problem").isNull()).alias("answered"))
    open_ones = (requests.where("prompt IS NOT NULL").select("utt_id", "prompt").join(known, "utt_id", "left")
                 .where("NOT coalesce(answered, false)").select("utt_id", "prompt", F.coalesce("call", F.lit(0)).alias("call")))
    expected = requests.where("prompt IS NOT NULL").count() - saved.where("problem IS NULL").count()
    chunks = min(MOST_CHUNKS, max(1, -(-expected // chunk_rows)))
    # Each chunk lies in files of its own, so the queue is read once in all.
    queue = materialize(open_ones.withColumn("chunk", F.pmod(F.xxhash64("utt_id"), F.lit(chunks)).cast("int")), "endpoint-queue", by=["chunk"])
    count = queue.count()
    if not count:
        return 0
    tasks = min(parallelism(queue), max_open)
    share = max_open // tasks

    def factory():
        client = client_factory()

        def answer(batch: pd.DataFrame) -> pd.DataFrame:
            replies, left, lock = [None] * len(batch), enumerate(batch.to_dict("records")), Lock()

            def serve(_: int) -> None:
                while True:
                    with lock:
                        i, request = next(left, (None, None))
                    if request is None:
                        return
                    replies[i] = ask(client, request, attempts, pause_s)

            with ThreadPoolExecutor(share) as pool:
                list(pool.map(serve, range(min(share, len(batch)))))
            return pd.DataFrame(replies, columns=[f.name for f in REPLY_FIELDS])
        return answer

    for chunk in range(chunks):
        part = queue.where(F.col("chunk") == chunk).drop("chunk")
        replies = map_batches(part, factory, REPLY_FIELDS, batch_size=share * 32, tasks=tasks)
        answers = replies.select("utt_id", strip_prompt("text_description", "prompt").alias("text_description"), "problem",
                                 F.lit(run).alias("run"), "n_calls", F.localtimestamp().alias("finished_at"))
        answers.write.mode("append").parquet(path)
    return count


def request_results(requests: DataFrame, path: str) -> DataFrame:
    """One row for each request: ``text_description``, else its ``problem``, the ``run`` that brought the answer, and ``n_calls`` of all runs."""
    saved = read_answers(requests.sparkSession, path)
    last = F.max_by(F.struct("text_description", "problem", "run"), F.struct(F.col("problem").isNull(), "run")).alias("last")
    known = saved.groupBy("utt_id").agg(last, F.sum("n_calls").cast("int").alias("n_calls"))
    problem = F.when(F.col("prompt").isNull(), F.lit(MISSING_KEYWORD)).when(F.col("last").isNull(), F.lit("not_sent")).otherwise(F.col("last.problem"))
    return requests.select("utt_id", "prompt").join(known, "utt_id", "left").select(
        "utt_id", "last.text_description", problem.alias("problem"), F.when(problem.isNull(), F.col("last.run")).alias("run"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"))
