"""Built-in frame-track estimators for runs without pretrained models.

They turn 16 kHz mono samples into the frame tracks the stage-1 reductions
consume: f0 with a periodicity per 10 ms step (the likeliest path through the
peaks of the normalised autocorrelation), and per speech-detector frame (270 samples) an SNR against the clip's noise
floor, an energy-decay C50 proxy, and speech segments from an energy gate.
Their values are not those of neural estimators, so bins must be fitted on
their output rather than taken from specs made for other estimators.
"""

from __future__ import annotations

import numpy as np

RATE = 16000
PITCH_HOP = 160          # 10 ms
PITCH_WINDOW = 1024
MIN_F0, MAX_F0 = 30.0, 1000.0
SNR_HOP = 270            # speech-detector frame
SPEECH_GATE_DB = 7.0     # above the noise floor
SPEECH_RANGE_SHARE = 0.4  # of the range from the noise floor to the loudest frame, if that is more
ABSOLUTE_GATE_DB = -60.0
C50_LAG_FRAMES = 3       # about 50 ms of detector frames
# Autocorrelation peaks of noise sit near 0.1; peaks are rescaled from this
# floor so the reductions' voicing threshold keeps only periodic frames.
PERIODICITY_FLOOR = 0.3
VOICING_GATE = 1e-3      # frame energy relative to the loudest frame (-30 dB)
CANDIDATES = 8           # pitches considered for a step
OCTAVE_COST = 0.03       # in peak height, for each octave that a pitch lies lower than another
JUMP_COST = 0.35         # in peak height, for each octave between neighbouring steps
STEPS_AT_ONCE = 2000

NAME = "builtin-autocorr-path"


def frames(x: np.ndarray, window: int, hop: int) -> np.ndarray:
    """Overlapping frames (n_frames, window), zero-padded at the end."""
    n = max(1, 1 + (len(x) - 1) // hop) if len(x) else 0
    if n == 0:
        return np.zeros((0, window), dtype=np.float32)
    padded = np.concatenate([x, np.zeros(window + hop, dtype=np.float32)])
    idx = np.arange(window)[None, :] + hop * np.arange(n)[:, None]
    return padded[idx]


def pitch_candidates(f: np.ndarray, rate: int) -> tuple[np.ndarray, ...]:
    """For each frame the ``CANDIDATES`` highest peaks of the autocorrelation: pitch (Hz), score, height; and the frame's energy."""
    f = f - f.mean(axis=1, keepdims=True)
    spec = np.fft.rfft(f, n=2 * PITCH_WINDOW, axis=1)
    ac = np.fft.irfft(np.abs(spec) ** 2, axis=1)[:, :PITCH_WINDOW]
    energy = ac[:, 0]
    norm = ac / np.maximum(energy, 1e-12)[:, None]
    lo, hi = int(rate / MAX_F0), min(int(rate / MIN_F0), PITCH_WINDOW - 2)
    lags = np.arange(lo, hi + 1)
    # Fewer samples overlap at longer lags, which lowers their peaks.
    even = norm[:, lo - 1:hi + 2] / (1 - np.arange(lo - 1, hi + 2) / PITCH_WINDOW)
    left, mid, right = even[:, :-2], even[:, 1:-1], even[:, 2:]
    score = np.where((mid >= left) & (mid >= right), np.minimum(mid, 1) - OCTAVE_COST * np.log2(lags / lo), -9.0)
    best = np.argpartition(-score, CANDIDATES, axis=1)[:, :CANDIDATES]
    take = lambda values: np.take_along_axis(values, best, axis=1)
    # The top of the parabola through a peak and its neighbours.
    bend = take(left) - 2 * take(mid) + take(right)
    shift = np.where(bend < -1e-9, 0.5 * (take(left) - take(right)) / np.minimum(bend, -1e-9), 0.0)
    return rate / (lags[best] + np.clip(shift, -0.5, 0.5)), take(score), take(norm[:, lo:hi + 1]), energy


def pitch_track(x: np.ndarray, rate: int = RATE) -> tuple[np.ndarray, np.ndarray]:
    """f0 (Hz) and periodicity (0..1) of every whole 10 ms step, taken at its middle.

    Of the candidates of all steps, the path with the highest peaks and the
    smallest jumps is kept, so single steps do not slip by an octave.
    """
    n = len(x) // PITCH_HOP
    if n == 0:
        return np.zeros(0, np.float32), np.zeros(0, np.float32)
    padded = np.concatenate((np.zeros((PITCH_WINDOW - PITCH_HOP) // 2, np.float32), x, np.zeros(PITCH_WINDOW, np.float32)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, PITCH_WINDOW)[::PITCH_HOP][:n]
    parts = [pitch_candidates(windows[i:i + STEPS_AT_ONCE], rate) for i in range(0, n, STEPS_AT_ONCE)]
    pitch, score, height, energy = (np.concatenate(c) for c in zip(*parts))
    loud = energy >= VOICING_GATE * max(float(energy.max()), 1e-12)
    octave, total, came_from = np.log2(pitch), score[0], np.zeros((n, CANDIDATES), np.int64)
    for i in range(1, n):
        jump = JUMP_COST * np.abs(octave[i][:, None] - octave[i - 1]) if loud[i] and loud[i - 1] else 0.0
        reached = total - jump + np.zeros((CANDIDATES, CANDIDATES))
        came_from[i] = reached.argmax(axis=1)
        total = reached.max(axis=1) + score[i]
    path = np.empty(n, np.int64)
    path[-1] = total.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = came_from[i, path[i]]
    step = np.arange(n)
    periodicity = np.clip((height[step, path] - PERIODICITY_FLOOR) / (1 - PERIODICITY_FLOOR), 0.0, 1.0)
    voiced = loud & (score[step, path] > -1)
    return pitch[step, path].clip(MIN_F0, MAX_F0).astype(np.float32), np.where(voiced, periodicity, 0.0).astype(np.float32)


def energy_tracks(x: np.ndarray, rate: int = RATE):
    """SNR and C50-proxy tracks (dB) per detector frame, and speech segments in seconds."""
    f = frames(x, SNR_HOP, SNR_HOP)
    if len(f) == 0:
        return np.zeros(0, np.float32), np.zeros(0, np.float32), []
    energy = (f.astype(np.float64) ** 2).mean(axis=1)
    db = 10 * np.log10(energy + 1e-10)
    # Clips may hold little silence, so the floor is near the quietest frame.
    floor = np.percentile(db, 2)
    speech = (db > floor + max(SPEECH_GATE_DB, SPEECH_RANGE_SHARE * (db.max() - floor))) & (db > ABSOLUTE_GATE_DB)
    snr = np.where(speech, db - floor, 0.0)
    late = np.concatenate([energy[C50_LAG_FRAMES:], np.zeros(C50_LAG_FRAMES)])
    c50 = np.where(speech, 10 * np.log10((energy + 1e-10) / (late + 1e-10)), 0.0)
    per_second = rate / SNR_HOP
    segments, start = [], None
    for i, s in enumerate(np.append(speech, False)):
        if s and start is None:
            start = i
        elif not s and start is not None:
            segments.append({"start": start / per_second, "end": min(i / per_second, len(x) / rate)})
            start = None
    return snr.astype(np.float32), np.clip(c50, -20, 80).astype(np.float32), segments
