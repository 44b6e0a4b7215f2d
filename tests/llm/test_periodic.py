"""Periodic runs against a search of all periods, on words made up for the test."""

import random

import pytest

from gridlytics.llm.periodic import collapse_runs, periodic_runs


def all_runs(words, least):
    """Every maximal stretch of each period, without those that have a smaller one."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(least, 2 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive(draw: random.Random) -> list[int]:
    """Few different words, half of the time with a phrase that goes round."""
    words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(70))]
    if draw.random() < 0.5 and len(words) > 10:
        period = draw.randrange(1, 9)
        words[5:-3] = [words[5 + i % period] for i in range(len(words) - 8)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_a_search_of_all_periods(least):
    draw = random.Random(least)
    for _ in range(500):
        words = repetitive(draw)
        assert periodic_runs(words, least) == all_runs(words, least)


def test_documents_keep_the_first_period_of_each_run(spark):
    draw = random.Random(9)
    texts = [" ".join(f"w{w}" for w in repetitive(draw)) for _ in range(150)]
    texts += [None, "", " \n ", "one", "a b\tc\n" * 9, texts[0], texts[0], "ha " * 50_000 + "end"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "é é " * 6, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = (text or "").split()
        want = [(0, 50_000, 1)] if len(words) > 40_000 else all_runs(words, 12)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == want and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_runs(docs.where("doc_id < 0")).count() == 0
