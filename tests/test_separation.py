"""Vocals are separated from a made-up accompaniment better than by a plain band filter."""

from __future__ import annotations

import numpy as np
import pytest

from voxtable.operators.audio import from_spectrogram, separate_by_factors, spectrogram


def likeness_db(estimate: np.ndarray, true: np.ndarray) -> float:
    """Scale-invariant ratio of what is true in an estimate to what is not."""
    part = (estimate @ true) / (true @ true) * true
    return 10 * np.log10((part @ part) / ((estimate - part) @ (estimate - part)))


@pytest.mark.parametrize("rate", [16000, 44100])
def test_vocals_gain_over_a_band_filter(rate):
    t = np.arange(rate * 4) / rate
    pitch = 170 + 40 * np.sin(2 * np.pi * 0.7 * t)
    phase = 2 * np.pi * np.cumsum(pitch) / rate
    voice = sum(np.sin(k * phase) / k for k in range(1, 8)) * (np.sin(2 * np.pi * 1.1 * t) > 0)
    held = sum(np.sin(2 * np.pi * f * t) for f in (220, 277, 330, 660)) * 0.4
    noise = np.random.default_rng(1).standard_normal(len(t)) * 0.05
    mix = (0.2 * (voice + held + noise)).astype(np.float32)
    vocals, others = separate_by_factors(mix, rate)
    assert np.abs(vocals + others - mix).max() < 1e-5
    spectrum, freqs = np.fft.rfft(mix), np.fft.rfftfreq(len(mix), 1 / rate)
    filtered = np.fft.irfft(spectrum * ((freqs >= 80) & (freqs <= 4000)), len(mix))
    assert likeness_db(vocals, voice) > likeness_db(filtered, voice) + 5


def test_spectrograms_turn_back_into_samples():
    x = np.random.default_rng(2).standard_normal(5000)
    assert np.abs(from_spectrogram(spectrogram(x, 1024), 1024, len(x)) - x).max() < 1e-9


@pytest.mark.parametrize("length", [0, 1, 700])
def test_short_and_silent_clips_have_stems(length):
    vocals, others = separate_by_factors(np.zeros(length, np.float32), 16000)
    assert len(vocals) == len(others) == length and not vocals.any()
