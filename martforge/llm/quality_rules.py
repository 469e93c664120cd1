"""Quality rules: a table of thresholds compiled into one Spark projection.

Each text is measured with built-in functions only (lengths, symbols, stop
words, repeated lines and repeated word windows), and every rule of the table
becomes one comparison in the same projection.  Nothing is shuffled: a text is
judged in the task that reads it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import WORD, free_name, read_table


class Rule(NamedTuple):
    """A document passes if low <= metric <= high; None leaves a side open."""
    name: str
    metric: str
    low: float | None
    high: float | None


RULES = [
    Rule("word_length", "mean_word_length", 2.5, 12.0),
    Rule("symbols", "symbol_ratio", None, 0.1),
    Rule("exclamations", "exclamation_ratio", None, 0.2),
    Rule("stop_words", "stop_word_ratio", 0.06, None),
    Rule("repeated_lines", "duplicate_line_ratio", None, 0.4),
    Rule("short_lines", "line_ratio", None, 0.5),
]

#: Very common words of prose, a line or two for each language: English, German,
#: French, Spanish, Italian, Portuguese, Dutch, Polish, Turkish and Russian.
STOP_WORDS = (
    "the of and to in is it that for on with as was are this by from at or be "
    "der die das und ist in zu den von mit nicht ein eine auf für sich auch "
    "le la les des et de du un une que qui dans pour pas est par au "
    "el los las y en es por con una del se no al lo más "
    "il di che è non per sono della gli nel "
    "o e do da em um uma não os com para "
    "het een van dat niet te zijn op voor met "
    "i w z na nie się jest to że do jak "
    "ve bir bu için ile da çok olarak "
    "и в не на что с он как это по из но к у за от"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3


def _repeated_words(pairs: Column) -> Column:
    """Words covered by windows that occur twice or more; ``pairs`` holds
    (window hash, position), sorted."""
    last = F.size(pairs) - 1
    twin = F.filter(pairs, lambda p, i: (
        ((i > 0) & (F.get(pairs, i - 1)["h"] == p["h"]))
        | ((i < last) & (F.get(pairs, i + 1)["h"] == p["h"]))))
    spots = F.flatten(F.transform(twin, lambda p: F.array(*[p["i"] + k for k in range(WINDOW)])))
    return F.size(F.array_distinct(spots))


def measure(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES,
            into: str = "quality") -> DataFrame:
    """``docs`` with one more column, the struct ``into``: counts, ratios, the
    names of broken rules, ``base_failed`` and ``kept``.

    A null text is measured like an empty one: it has no words and fails.
    Windows are compared by a 64-bit hash of their words.
    """
    w, v, h, p, m = (free_name(docs, f"{into}_{x}")
                     for x in ("words", "hashes", "windows", "pairs", "counts"))
    whole = F.coalesce(F.col(text), F.lit(""))
    words, hashes, windows, pairs, n = (F.col(x) for x in (w, v, h, p, m))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    combined = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))
    located = F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))

    counted = (
        docs.withColumn(w, F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
        .withColumn(v, F.transform(words, lambda x: F.xxhash64(x)))
        .withColumn(h, combined)
        .withColumn(p, located)
        .withColumn(m, F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_replace(whole, r"[^#*$%&|<>!]+", "").alias("marks"),
            F.size(F.filter(words, lambda x: x.isin(
                [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))).alias("n_stop_words"),
            lines.alias("lines"),
            F.when(pairs.isNull(), F.lit(0)).otherwise(_repeated_words(pairs)).cast("long")
            .alias("n_repeat_words"))))
    n_symbols = F.length(F.replace(n["marks"], F.lit("!"), F.lit(""))).cast("long")
    n_exclamations = F.length(n["marks"]) - n_symbols
    n_words, n_lines = n["n_words"], F.size(n["lines"])
    duplicate_lines = (n_lines - F.size(F.array_distinct(n["lines"]))).cast("long")
    metrics = {
        "mean_word_length": n["word_chars"] / n_words,
        "symbol_ratio": n_symbols / n_words,
        "exclamation_ratio": n_exclamations / n_words,
        "stop_word_ratio": n["n_stop_words"] / n_words,
        "duplicate_line_ratio": duplicate_lines / n_lines,
        "line_ratio": n_lines / n_words,
    }
    failed = (n_words < MIN_WORDS) | (100 * n["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)

    def broken(rule: Rule) -> Column:
        value = F.when(n_words > 0, metrics[rule.metric])
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        return F.when(outside, F.lit(rule.name))

    rejected = F.array_compact(F.array(*[broken(r) for r in rules]))
    return (counted.withColumn(into, F.struct(
        n_words, n["word_chars"].alias("word_chars"), n_symbols.alias("n_symbols"),
        duplicate_lines.alias("n_dup_lines"), n["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), rejected.alias("broken_rules"),
        (~failed & (F.size(rejected) == 0)).alias("kept"))).drop(w, v, h, p, m))


def keep_good(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, columns unchanged."""
    verdict, row = free_name(docs, "quality"), free_name(docs, "row")
    # a filter on the row number stays above the measures; pushed below them,
    # it would compute each of them again wherever another one uses it
    return (measure(docs, text, rules, verdict).withColumn(row, F.monotonically_increasing_id())
            .where(F.col(verdict)["kept"] & (F.col(row) >= 0)).drop(verdict, row))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, broken_rules, kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return measure(docs).select("doc_id", "quality.*")
