"""Reuse of derived DataFrames within one job.

Composite jobs ask for the same derived frame (clean sales, the org tree, size flags, …)
from several places. Building a DataFrame analyses its plan eagerly, so rebuilding a shared
sub-result many times costs driver time, and distinct but equal subtrees only meet again
at exchange reuse. Memoising the frame per input (a table catalogue or a DataFrame) and
per arguments hands every caller the same object, so its plan is built once.
"""

from __future__ import annotations

import functools
import weakref

_MEMO: "weakref.WeakKeyDictionary[object, dict]" = weakref.WeakKeyDictionary()


def memoized(fn):
    """Memoise ``fn(first, *args, **kwargs)`` on the identity of ``first`` and the other
    (hashable) arguments."""

    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        try:
            key = (fn.__qualname__, args, tuple(sorted(kwargs.items())))
            hash(key)
        except TypeError:
            return fn(first, *args, **kwargs)
        store = _MEMO.setdefault(first, {})
        if key not in store:
            store[key] = fn(first, *args, **kwargs)
        return store[key]

    return wrapper
