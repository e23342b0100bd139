"""Built-in estimators recover synthetic tones with known pitch and duration."""

from __future__ import annotations

import numpy as np
import pytest

from voxtable.operators import estimators


def tone(hz, seconds=0.8, silence=0.25, rate=16000):
    t = np.arange(int(rate * seconds)) / rate
    pad = np.zeros(int(rate * silence), dtype=np.float32)
    return np.concatenate([pad, (0.5 * np.sin(2 * np.pi * hz * t)).astype(np.float32), pad])


@pytest.mark.parametrize("hz", [110.0, 200.0, 310.0])
def test_pitch_of_voiced_frames(hz):
    f0, per = estimators.pitch_track(tone(hz))
    voiced = f0[per >= 0.5]
    assert len(voiced) > 50
    assert np.median(voiced) == pytest.approx(hz, rel=0.03)


def test_speech_segments_cover_the_tone():
    snr, c50, segments = estimators.energy_tracks(tone(200.0))
    total = sum(s["end"] - s["start"] for s in segments)
    assert total == pytest.approx(0.8, abs=0.05)
    assert segments[0]["start"] == pytest.approx(0.25, abs=0.03)
    assert snr.max() > 30


def test_silence_has_no_speech():
    snr, c50, segments = estimators.energy_tracks(np.zeros(16000, dtype=np.float32))
    assert segments == [] and float(np.abs(snr).max()) == 0.0


def test_onsets_and_noise_are_not_voiced():
    rng = np.random.default_rng(0)
    x = tone(150.0) + (0.001 * rng.standard_normal(len(tone(150.0)))).astype(np.float32)
    f0, per = estimators.pitch_track(x)
    voiced = f0[per >= 0.065]
    assert np.abs(voiced - 150.0).max() < 5.0


@pytest.mark.parametrize("start", [60.0, 97.0, 180.0, 250.0, 490.0])
@pytest.mark.parametrize("octaves_per_second", [-1.0, 0.0, 1.0])
@pytest.mark.parametrize(("seconds", "silence"), [(0.2, 0.05), (1.2, 0.02), (0.7, 0.4)])
def test_noisy_glides_are_followed(start, octaves_per_second, seconds, silence):
    """Made-up tones that glide by up to an octave a second, 15 dB above their noise."""
    octaves = octaves_per_second * seconds
    if not 60 <= start * 2 ** octaves <= 500:
        octaves_per_second = 0.0
    t = np.arange(int(16000 * seconds)) / 16000
    hz = start * 2 ** (octaves_per_second * t)
    pad = np.zeros(int(16000 * silence))
    x = np.concatenate((pad, 0.3 * np.sin(2 * np.pi * np.cumsum(hz) / 16000), pad))
    noise = np.random.default_rng(int(start)).standard_normal(len(x)) * 0.3 / 2 ** 0.5 * 10 ** (-15 / 20)
    x = (x + noise).astype(np.float32)
    f0, periodicity = estimators.pitch_track(x)
    assert len(f0) == len(x) // 160
    middle = (np.arange(len(f0)) + 0.5) / 100 - silence
    inside = (middle > 0.05) & (middle < seconds - 0.05)
    true = start * 2 ** (octaves_per_second * middle[inside])
    good = (np.abs(f0[inside] / true - 1) < 0.03) & (periodicity[inside] >= 0.065)
    assert good.mean() >= 0.95
    segments = estimators.energy_tracks(x)[2]
    assert len(segments) == 1
    assert abs(segments[0]["start"] - silence) < 0.05 and abs(segments[0]["end"] - silence - seconds) < 0.05
