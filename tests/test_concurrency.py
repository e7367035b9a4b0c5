"""Tests for thread-safe memoization."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from earlybell.concurrency import once


def test_once_memoizes_per_key_without_blocking_other_keys():
    calls, barrier = [], Barrier(2, timeout=10)

    @once
    def load(name):
        calls.append(name)
        barrier.wait()
        time.sleep(0.05)
        return name.upper()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(load, "aaabbb")) == list("AAABBB")
    assert sorted(calls) == ["a", "b"]
