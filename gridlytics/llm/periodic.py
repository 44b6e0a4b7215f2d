"""Periodic runs of words: stretches in which a phrase follows itself again and again.

The words of a text are appended one by one to a suffix automaton. Its suffix links form
a tree that is kept as a link-cut tree: the path from the root to the newest prefix is
one preferred path, and every preferred path carries the place at which it was last
visited. Appending a word visits its prefix's path and recolours the segments on it. A
segment that was last visited at place ``e``, down to a string of length ``n``, says that
the ``n`` words up to ``e`` and up to here are the same. If the two places are at most
``n`` apart, they form a square, and squares that begin at one place with one period are
the same run, which grows to the right as long as words arrive that keep it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.hashing import Words, mix
from gridlytics.llm.tables import text_slices

LEAST_WORDS = 12
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class LastVisits:
    """Suffix automaton of a growing sequence, with the last visit of every suffix.

    Node 1 is the root and 0 means none. ``left``, ``right`` and ``up`` are the splay trees
    of the preferred paths, ordered by depth; ``up`` of a tree's root is the node above its
    path. ``visited`` holds for each such root the place at which its path was last visited.
    """

    def __init__(self) -> None:
        self.follow: list[dict[int, int]] = [{}, {}]
        self.length, self.link = [0, 0], [0, 0]
        self.left, self.right, self.up, self.visited = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.whole, self.place = 1, -1

    def _add(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.follow.append(follow)
        for column in (self.left, self.right, self.up):
            column.append(0)
        self.visited.append(-1)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree; the path's last visit moves with the root."""
        left, right, up = self.left, self.right, self.up
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            for node in ((p, x) if (left[g] == p) == (left[p] == x) else (x, x)) if inner else (x,):
                above = up[node]
                top = up[above]
                if left[above] == node:
                    moved = left[above] = right[node]
                    right[node] = above
                else:
                    moved = right[above] = left[node]
                    left[node] = above
                if moved:
                    up[moved] = above
                if top and left[top] == above:
                    left[top] = node
                elif top and right[top] == above:
                    right[top] = node
                else:
                    self.visited[node] = self.visited[above]
                up[above], up[node] = node, top

    def _extend(self, word: int) -> int:
        """State of the sequence with ``word`` appended, hung below its longest earlier suffix."""
        follow, link, length = self.follow, self.link, self.length
        p, new = self.whole, self._add(length[self.whole] + 1, 1, {})
        while p and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        if p:
            q = follow[p][word]
            if length[q] > length[p] + 1:
                middle = self._add(length[p] + 1, link[q], dict(follow[q]))
                self._splay(q)  # the new node goes right above q, on the same preferred path
                above = self.left[middle] = self.left[q]
                if above:
                    self.up[above] = middle
                self.left[q], self.up[middle], link[q] = middle, q, middle
                while p and follow[p].get(word) == q:
                    follow[p][word] = middle
                    p = link[p]
                q = middle
            link[new] = q
        self.up[new] = link[new]
        return new

    def append(self, word: int) -> list[tuple[int, int]]:
        """Append a word; return ``(place, length)`` of the earlier visits on its path.

        Each says that the ``length`` words up to ``place`` are also the last ones now, and
        no longer common end exists.
        """
        right, up, visited = self.right, self.up, self.visited
        self.whole = x = self._extend(word)
        self.place += 1
        below, met = 0, []
        while x:
            self._splay(x)
            if below:
                met.append((visited[x], self.length[x]))
            if right[x]:
                visited[right[x]] = visited[x]
            right[x] = below
            below, x = x, up[x]
        visited[below] = self.place
        return met


def periodic_runs(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence, by start and then period.

    A run keeps its smallest period over at least two of them and ``least`` words, and
    neither neighbour extends it.
    """
    visits, ends = LastVisits(), {}
    for place, word in enumerate(words):
        for earlier, length in visits.append(word):
            if place - earlier <= length and earlier >= 0:
                ends[earlier - length + 1, place - earlier] = place + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items() if end - start >= least)


def repetitive_stretches(words: Words, least: int = LEAST_WORDS) -> Iterator[tuple[int, int]]:
    """Stretches ``(start, end)`` of the words of all texts outside which no run has a word.

    A run's first and last halves are equal up to its period, so each of its words lies in
    a phrase of ``least / 2`` words that occurs twice in the run. Words in no such phrase part
    the text, and the test is repeated within the parts until they stay the same.
    """
    size = max(1, least // 2)
    phrases, whole = words.runs(size)
    starts = np.flatnonzero(whole)
    part = np.searchsorted(words.first, starts, side="right").astype(np.uint64)
    while len(starts):
        _, name, count = np.unique(phrases[starts] ^ mix(part), return_inverse=True, return_counts=True)
        stays = count[name] > 1
        if stays.all():
            break
        starts, part = starts[stays], part[stays]
        # Phrases that neither overlap nor touch, or lie in different texts, belong to different parts.
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (np.diff(starts) > size) | (part[1:] != part[:-1])
        part = np.cumsum(fresh).astype(np.uint64)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(starts) else []
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        if starts[b - 1] + size - starts[a] >= least:
            yield int(starts[a]), int(starts[b - 1]) + size


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists every periodic run of white-space separated words (:func:`periodic_runs`),
    places counted from 0. ``collapsed`` has the words, joined by single spaces, without
    those that only repeat a run's first period. Null and empty texts have no words, no
    runs and an empty ``collapsed``; repeated rows get equal results. Words are compared by
    64-bit hashes. Memory grows with the longest repetitive stretch of a text, by about
    one kilobyte a word.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            runs: list[list[dict]] = [[] for _ in range(len(part))]
            for a, b in repetitive_stretches(words, least):
                own = int(np.searchsorted(words.first, a, side="right")) - 1
                at = a - int(words.first[own])
                names = np.unique(words.hashes[a:b], return_inverse=True)[1].tolist()
                runs[own] += [{"start": at + s, "length": n, "period": p} for s, n, p in periodic_runs(names, least)]
            texts = []
            for text, found in zip(part["text"].cast(pa.binary()).to_pylist(), runs):
                kept = (text or b"").split()
                if found:
                    gone = np.zeros(len(kept), bool)
                    for run in found:
                        gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
                    kept = [kept[i] for i in np.flatnonzero(~gone)]
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.diff(words.first)), pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"id {kind}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_column)
