"""Test that backtests limit concurrency, so only a few training sets are held at once."""

import time

from shelfcast.plans import backtest


def test_at_most_two_trials_run_concurrently(odd, monkeypatch):
    active_cutoffs, concurrency_samples = set(), []

    def slow_trial(history, cutoff, *_):
        active_cutoffs.add(cutoff)
        time.sleep(0.5)
        concurrency_samples.append(len(active_cutoffs))
        active_cutoffs.remove(cutoff)
        return history

    monkeypatch.setattr(backtest, "_trial", slow_trial)
    backtest.rolling_origin_backtest(odd.weekly())
    assert len(concurrency_samples) == 4 and max(concurrency_samples) <= 2
