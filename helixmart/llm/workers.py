"""Memory of Spark's Python workers, which live on when their tasks have ended.

What a worker learned in one task helps in the next one, so it is kept while tasks
follow each other.  A worker that stays idle gives its memory back, for the next
stage needs it elsewhere on the machine.
"""

from __future__ import annotations

import ctypes
import gc
import threading
from collections.abc import Callable, Iterable, Iterator
from functools import cache, wraps

import pyarrow as pa

IDLE_SECONDS = 1.0

_kept: list[Callable[[], None]] = []
_waiting: list[threading.Timer] = []


def kept_between_tasks(make: Callable) -> Callable:
    """``functools.cache`` for what a worker may forget when it is idle."""
    cached = cache(make)
    _kept.append(cached.cache_clear)
    return cached


def _give_back() -> None:
    for forget in _kept:
        forget()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries hold freed memory back
    if trim:
        trim(0)


def task(work: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """A function for ``mapInArrow`` after which an idle worker gives its memory back."""
    @wraps(work)
    def run(batches: Iterable) -> Iterator:
        while _waiting:
            _waiting.pop().cancel()
        try:
            yield from work(batches)
        finally:
            timer = threading.Timer(IDLE_SECONDS, _give_back)
            timer.daemon = True
            timer.start()
            _waiting.append(timer)

    return run
