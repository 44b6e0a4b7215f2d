"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds one measure of a text. All measures and all rules are columns of one
``select``, so a document is judged where it is read, without shuffles or functions of
its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import let

_BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for on with as be are was this by from at or "
              "der die das und von den zu mit sich auf ein eine nicht ist im dem des für als "
              "le la les de des du et un une en est que qui pour dans par sur pas au avec "
              "el los las del y se para con su no es por al lo una").split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Documents that fail one of these are unfit whatever else holds.
BASE_RULES = [
    Rule("too few words", "n_words", least=10),
    Rule("repeats itself", "repeated_word_ratio", most=0.2),
]
QUALITY_RULES = BASE_RULES + [
    Rule("unusual word length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("exclamations", "exclamation_ratio", most=0.2),
    Rule("few stop words", "stop_word_ratio", least=0.02),
    Rule("repeated lines", "dup_line_ratio", most=0.3),
]


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def _count(text: Column, letters: str) -> Column:
    return (F.length(text) - F.length(_without(text, letters))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Number of words in phrases of five that occur twice or more.

    Phrases are hashed and ordered with their places, so equal ones are neighbours;
    the places of repeated ones, in order, then say how many words each adds.
    """
    phrases = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]).alias("h"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
        places = F.array_sort(F.transform(again, lambda x: x["at"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    distinct = lambda found: F.size(F.array_distinct(F.transform(found, lambda x: x["h"])))
    repeated = let(phrases, lambda found: F.when(distinct(found) < F.size(found), let(F.sort_array(found), covered)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) >= WINDOW, repeated).otherwise(F.lit(0).cast("long"))


def _measures(text: Column) -> Column:
    """Counts of a text as one struct; words are split once."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, _BLANKS) != "")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return let(lines, lambda found: let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(_without(text, _BLANKS)).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _count(text, "!").alias("n_exclamations"),
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words"))))


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def broken_rules(rules: list[Rule]) -> Column:
    """Names of the rules that a row's measures break."""
    outside = lambda r: (F.lit(False) if r.least is None else F.col(r.measure) < r.least) | (
        F.lit(False) if r.most is None else F.col(r.measure) > r.most)
    return F.array_compact(F.array(*[F.when(outside(r), F.lit(r.name)) for r in rules]))


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, counts, ratios, broken)`` for every row of ``docs``.

    Counts are ``n_words`` (separated by white space), ``word_chars``, ``n_symbols``,
    ``n_exclamations``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line),
    ``n_stop_words`` and ``n_repeat_words`` (in phrases of five words that occur again).
    ``broken`` names the rules that the document breaks, none if it is fit. Null and empty
    texts count as no words and have ratios of 0; repeated rows get equal results.
    """
    measured = docs.select(F.col(id_column).alias("_id"), _measures(F.coalesce(text_column, F.lit(""))).alias("m")).select(
        "_id", "m.*").withColumns({
            "mean_word_chars": _ratio("word_chars", "n_words"), "symbol_ratio": _ratio("n_symbols", "n_words"),
            "exclamation_ratio": _ratio("n_exclamations", "n_words"), "stop_word_ratio": _ratio("n_stop_words", "n_words"),
            "dup_line_ratio": _ratio("n_dup_lines", "n_lines"), "repeated_word_ratio": _ratio("n_repeat_words", "n_words")})
    return measured.withColumn("broken", broken_rules(rules or QUALITY_RULES)).withColumnRenamed("_id", id_column)
