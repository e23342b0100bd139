"""Descriptions that contradict keywords, on made-up sentences."""

from __future__ import annotations

import re

from tests.conftest import duck_rows
from voxtable.plans import curation_jobs, describe_jobs, tagging_jobs

PITCH = ["very low pitch", "low pitch", "a bit low pitch", "moderate pitch", "a bit high pitch", "high pitch", "very high pitch"]


def test_finished_descriptions_are_checked_once_for_each_utterance(spark, sf001):
    spec = {m: labels for m, labels in duck_rows("SELECT measure, any_value(labels) FROM bin_specs WHERE spec_name = 'preset_a' GROUP BY 1", sf001)[0]}
    order = {r["utt_id"]: (r["annotated_at"], r["shard"], r["row_index"]) for r in curation_jobs.upsert_annotations(spark, sf001).collect()}
    texts = {r["utt_id"]: r["text_description"] for r in describe_jobs.collect_descriptions(spark, sf001).collect()}
    want = set()
    for row in tagging_jobs.tag_keywords_stored_edges(spark, sf001).collect():
        utt_id, text = row["utt_id"], texts[row["utt_id"]]
        if not text or order[utt_id] != (row["annotated_at"], row["shard"], row["row_index"]):
            continue
        for measure in ("reverberation", "sdr_noise", "speech_monotony", "speaking_rate", "pitch"):
            labels, own = spec[measure], row[measure]
            left = text.lower()
            for label in sorted(labels, key=len, reverse=True):
                pattern = rf"(?<![^\W_]){re.escape(label)}(?![^\W_])"
                if re.search(pattern, left):
                    left = re.sub(pattern, "#", left)
                    if own and 2 * abs(labels.index(own) - labels.index(label)) >= len(labels):
                        want.add((utt_id, measure, own, label, text))
    found = [tuple(r) for r in describe_jobs.verify_descriptions(spark, sf001).collect()]
    assert want and len(found) == len(want) and set(found) == want
