"""Passwords, tokens and keys in texts: fixed rules, and a small network that judges what the rules leave open.

Candidates are runs of token characters that are long enough and hold a digit.
Each is read with its surroundings by a character network of one convolution, in
numpy. It learns from all labelled findings, by default the spans that the rules find
against all other candidates. Groups of findings are learnt from side by side, and
after each round the networks are averaged. A held-out part of the labels calibrates its
scores and sets the threshold at which the wanted share of secrets is found.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtable.llm.arrow_text import mapped, prepare_session
from voxtable.session import materialize

KINDS = ("assign", "access", "hex", "model")
GROUP_FINDINGS, MOST_GROUPS = 8192, 256
LOGIT_STEP = 0.01
BEFORE, INSIDE, AFTER = 24, 32, 8
WINDOW = BEFORE + INSIDE + AFTER
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile(r"[0-9]")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all spans that the rules find, in code points."""
    lower, found = text.lower(), []
    if any(word in lower for word in _WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    if not _DIGIT.search(text):
        return []
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate in pieces of ``INSIDE`` characters, each with what stands around it."""
    return [text[max(0, at - BEFORE):at].rjust(BEFORE) + text[at:min(end, at + INSIDE)].ljust(INSIDE) + text[min(end, at + INSIDE):][:AFTER].ljust(AFTER)
            for at in range(start, end, INSIDE)]


def _codes(texts: list[str]) -> np.ndarray:
    """Printable ASCII characters as 1 to 95, all others as 0."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, WINDOW)
    return np.where((points >= 32) & (points < 127), points - 31, 0)


class SecretNetwork:
    """Characters -> vectors -> convolution over five characters -> maximum over places -> score."""

    def __init__(self, seed: int = 5, size: int = 8, filters: int = 24, width: int = 5):
        rng = np.random.default_rng(seed)
        self.width, self.scale, self.shift, self.threshold = width, 1.0, 0.0, np.inf
        self.weights = [rng.normal(0, 0.5, (96, size)), rng.normal(0, (2 / (width * size)) ** 0.5, (width * size, filters)),
                        np.zeros(filters), rng.normal(0, filters ** -0.5, filters), np.zeros(1)]
        self.means, self.squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        self.steps = np.zeros(1)

    def _parts(self) -> list[np.ndarray]:
        return [*self.weights, *self.means, *self.squares, self.steps]

    def state(self) -> np.ndarray:
        """All that learning has changed, as one row of numbers."""
        return np.concatenate([part.ravel() for part in self._parts()])

    def load(self, state: np.ndarray) -> None:
        at = 0
        for part in self._parts():
            part[...] = state[at:at + part.size].reshape(part.shape)
            at += part.size

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        letters, kernel, bias, out, base = self.weights
        places = codes.shape[1] - self.width + 1
        at = codes[:, np.arange(places)[:, None] + np.arange(self.width)]
        seen = letters[at].reshape(len(codes), places, -1)
        active = seen @ kernel + bias
        peak = active.argmax(axis=1)
        top = np.take_along_axis(active, peak[:, None], 1)[:, 0]
        return at, seen, peak, top, np.maximum(top, 0) @ out + base[0]

    def logits(self, texts: list[str]) -> np.ndarray:
        codes = _codes(texts)
        return np.concatenate([self._forward(codes[i:i + 2048])[-1] for i in range(0, len(codes), 2048)])

    def learn(self, texts: list[str], labels: np.ndarray, shares: np.ndarray, seed: int, batch: int = 64, rate: float = 0.01) -> None:
        """One pass of Adam over the findings; ``shares`` say how much each weighs."""
        codes, order = _codes(texts), np.random.default_rng(seed).permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            at, seen, peak, top, logit = self._forward(codes[rows])
            slope = (1 / (1 + np.exp(-logit)) - labels[rows]) * shares[rows] / shares[rows].sum()
            d_top = slope[:, None] * self.weights[3] * (top > 0)
            best = np.take_along_axis(seen, peak[:, :, None], 1)
            d_seen = d_top[:, :, None] * self.weights[1].T
            d_letters = np.zeros_like(self.weights[0])
            np.add.at(d_letters, np.take_along_axis(at, peak[:, :, None], 1), d_seen.reshape(*d_seen.shape[:2], self.width, -1))
            grads = [d_letters, np.einsum("nfk,nf->kf", best, d_top), d_top.sum(axis=0), np.maximum(top, 0).T @ slope, slope.sum(keepdims=True)]
            self.steps += 1
            for weight, grad, mean, square in zip(self.weights, grads, self.means, self.squares):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad ** 2 - square)
                weight -= rate * mean / (1 - 0.9 ** self.steps) / (np.sqrt(square / (1 - 0.999 ** self.steps)) + 1e-8)

    def calibrate(self, logit: np.ndarray, y: np.ndarray, shares: np.ndarray, recall: float) -> None:
        """Platt scaling by gradient steps, then the highest threshold that keeps ``recall``, at least one half."""
        shares = shares / shares.sum()
        for _ in range(500):
            wrong = (1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -30, 30))) - y) * shares
            self.scale = max(0.01, self.scale - 0.05 * float((wrong * logit).sum()))
            self.shift -= 0.05 * float(wrong.sum())
        order = np.argsort(logit)
        order = order[y[order] == 1]
        if len(order):
            below = np.cumsum(shares[order])
            lowest = logit[order][np.searchsorted(below, (1 - recall) * below[-1], side="right")]
            self.threshold = max(0.5, float(self._scaled(lowest)))

    def _scaled(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -30, 30)))

    def scores(self, texts: list[str]) -> np.ndarray:
        return self._scaled(self.logits(texts)) if texts else np.zeros(0)


def label_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(context, secret)`` of every candidate; it is a secret if it overlaps a span of the rules."""
    prepare_session(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                if own := candidates(text):
                    known = rule_spans(text)
                    found += [(windows(text, a, b)[0], any(s < b and a < e for s, e, _ in known)) for a, b in own]
            if found:
                context, secret = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(secret)], ["context", "secret"])

    return docs.select(text_column).dropna().mapInArrow(run, "context string, secret boolean")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Number, contexts, labels and shares of each group of findings, and which of them are held out: every fourth."""
    for batch in batches:
        for group, found in zip(batch.column("group").to_pylist(), batch.column("findings")):
            labels, shares = (np.array(found.values.field(name).to_pylist(), float) for name in ("secret", "share"))
            yield group, found.values.field("context").to_pylist(), labels, shares, np.arange(len(labels)) % 4 == 3


def _learn_round(groups: DataFrame, network: SecretNetwork, seed: int) -> None:
    """Let a copy of the network learn from each group, and load their average."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts, labels, shares, held in _grouped(batches):
            own = copy.deepcopy(network)
            own.learn([t for t, h in zip(texts, held) if not h], labels[~held], shares[~held], seed)
            yield pa.RecordBatch.from_pydict({"group": [group], "rows": [int((~held).sum())], "state": [own.state().tobytes()]})

    learnt = sorted(groups.mapInArrow(run, "group long, rows long, state binary").collect())  # MOST_GROUPS rows at most
    network.load(np.average([np.frombuffer(r["state"]) for r in learnt], axis=0, weights=[r["rows"] for r in learnt]))


def _held_out_logits(groups: DataFrame, network: SecretNetwork) -> DataFrame:
    """``(place, secret, share)``: the weight of the held-out findings at each step of the logit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, labels, shares, held in _grouped(batches):
            if held.any():
                logits = network.logits([t for t, h in zip(texts, held) if h])
                places = np.floor(np.clip(logits, -50, 50) / LOGIT_STEP).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(labels[held]), pa.array(shares[held])], ["place", "secret", "share"])

    found = groups.mapInArrow(run, "place long, secret double, share double")
    return found.groupBy("place", "secret").agg(F.sum("share").alias("share"))


def train_network(findings: DataFrame, recall: float = 0.95, rounds: int = 8) -> SecretNetwork:
    """Fit the network to all ``(context, secret)`` rows; secrets and others weigh the same in all.

    Equal findings are learnt from once, with the weight of their number. Without
    findings of both kinds nothing can be learnt, and the network finds nothing.
    """
    counted = materialize(findings.groupBy("context", "secret").agg(F.count("*").alias("n")), "findings")
    kinds = counted.groupBy("secret").agg(F.sum("n").alias("n"), F.count("*").alias("different")).collect()
    network = SecretNetwork()
    if len(kinds) < 2 or min(k["n"] for k in kinds) < 8:
        return network
    size = {k["secret"]: k["n"] for k in kinds}
    share = F.col("n") / F.when(F.col("secret"), size[True]).otherwise(size[False])
    number = min(MOST_GROUPS, -(-sum(k["different"] for k in kinds) // GROUP_FINDINGS))
    finding = F.struct(F.xxhash64("secret", "context").alias("order"), "context", "secret", share.alias("share"))
    grouped = counted.groupBy(F.pmod(F.xxhash64("context"), F.lit(number)).alias("group")).agg(F.array_sort(F.collect_list(finding)).alias("findings"))
    groups = materialize(grouped.repartition(number), "finding-groups")
    for seed in range(rounds):
        _learn_round(groups, network, seed)
    held = sorted(_held_out_logits(groups, network).collect())  # one row for each step of the logit and kind
    if held:
        place, secret, share = np.array(held, float).T
        network.calibrate(place * LOGIT_STEP, secret, share, recall)
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (code points, end exclusive) and score of each span, in order.

    Spans of the rules have score 1. The network adds candidates, of kind
    ``model``, that overlap none of them. Null and empty texts have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(part: pa.RecordBatch) -> list[pa.Array]:
        found, open_, pieces = [], [], []
        for row, text in enumerate(part.column(text_column)):
            text = text.as_py() or ""
            spans = rule_spans(text)
            found.append([(s, KINDS.index(k), e, 1.0) for s, e, k in spans])
            for a, b in candidates(text):
                if not any(s < b and a < e for s, e, _ in spans):
                    own = windows(text, a, b)
                    open_.append((row, a, b, len(pieces)))
                    pieces += own
        if open_:
            best = np.maximum.reduceat(network.scores(pieces), [at for *_, at in open_])
            for (row, a, b, _), score in zip(open_, best.tolist()):
                if score >= network.threshold:
                    found[row].append((a, KINDS.index("model"), b, score))
        return [pa.array([[{"kind": KINDS[k], "start": s, "end": e, "score": p} for s, k, e, p in sorted(x)] for x in found], kind)]

    return mapped(docs, "secrets array<struct<kind:string,start:long,end:long,score:double>>", run, size_by=text_column)
