"""Quality rules against counts made word by word, on texts made up for the test."""

import random
from collections import Counter

from gridlytics.llm.rules import Rule, judge_quality


def counted(text):
    words = (text or "").split()
    phrases = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(phrases)
    repeated = {k for i, phrase in enumerate(phrases) if often[phrase] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
            "n_exclamations": (text or "").count("!"), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_stop_words": sum(w.lower() in ("the", "la") for w in words), "n_repeat_words": len(repeated)}


def test_measures_and_broken_rules(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(["the ", "x ", "z ", "ñandú ", "La\t", "a|b ", "$ ", "\n", "hey! "]) for _ in range(draw.randrange(80))) for _ in range(200)]
    texts += [None, "", "\n\n", "one", "x q z " * 3000, "a\nb\na\n a\na", texts[5], texts[5]]
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(None, "the cat", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want, found = counted(text), got[i]
        assert {k: found[k] for k in want} == want
        assert ("too few words" in found.broken) == (want["n_words"] < 10)
        assert ("repeats itself" in found.broken) == (100 * want["n_repeat_words"] > 20 * want["n_words"])
        assert ("symbols" in found.broken) == (want["n_symbols"] > 0.1 * want["n_words"] > 0)
    own = judge_quality(docs, [Rule("long", "n_words", most=5), Rule("any", "n_lines", least=None)]).where("doc_id IS NULL OR doc_id = 204")
    assert sorted(len(r.broken) for r in own.collect()) == [0, 1]
    assert judge_quality(docs.where("doc_id < 0")).count() == 0


def test_rules_stay_in_the_scan_stage_without_python(spark):
    plan = judge_quality(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
