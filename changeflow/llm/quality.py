"""Quality rules for texts, cheapest and most selective first.

A text is rejected by the first rule it breaks, and later rules are not
computed for it. A sample tells how many texts each rule rejects and how long
it takes; rules run in order of rejections per second. The order changes the
time only, never the verdict. All work is done by built-in expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"

#: What breaks each rule, over the measures and `text`.
RULES = {
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "few_letters": r"2 * regexp_count(text, '\\p{L}') < word_chars",
    "shouting": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
}


def add_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Append counts of each whole text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    Lines without a word are not counted. `n_repeat_words` are the words that
    lie in a run of three words found at least twice in the text. Runs are
    compared by hashes of 64 bits less those that number the text's words.
    Null and empty texts have zero everywhere. Columns of these names are
    replaced.
    """
    names = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = df.select(*kept, F.regexp_extract_all(value, F.lit(WORD), 0).alias("__words"), lines.alias("__lines"), F.regexp_count(value, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    # hash and position of each run share one number, so that sorting numbers brings equal runs together
    runs = F.expr("""
        case when size(__words) < 4 then array() else array_sort(transform(sequence(0, size(__words) - 3), i ->
            shiftleft(xxhash64(__words[i], __words[i + 1], __words[i + 2]), length(bin(size(__words)))) | i)) end""")
    second = first.select(*[c for c in first.columns if c != "__lines"], F.size("__lines").cast("long").alias("n_lines"), (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"), runs.cast("array<bigint>").alias("__runs"), F.length(F.bin(F.size("__words"))).alias("__width"))
    repeated = F.expr("""
        filter(__runs, (r, i) -> coalesce(shiftright(r, __width) = shiftright(get(__runs, i - 1), __width), false)
                              or coalesce(shiftright(r, __width) = shiftright(get(__runs, i + 1), __width), false))""")
    third = second.withColumn("__repeated", repeated)
    covered = F.expr("size(array_distinct(flatten(transform(__repeated, r -> transform(array(0, 1, 2), k -> (r & (shiftleft(1L, __width) - 1)) + k)))))")
    return third.select(*kept, F.size("__words").cast("long").alias("n_words"), F.length(F.array_join("__words", "")).cast("long").alias("word_chars"), "n_symbols", "n_lines", "n_dup_lines", covered.cast("long").alias("n_repeat_words"))


def ordered_rules(measured: DataFrame, rules: dict[str, str], sample_rows: int = 500) -> list[str]:
    """Names of the rules by rejections per second, estimated on up to `sample_rows` measured rows."""
    sample = measured.limit(sample_rows).persist()
    try:
        sample.count()
        worth = {}
        for name, broken in rules.items():
            began = time.perf_counter()
            rejected = sample.where(F.expr(broken)).count()
            worth[name] = rejected / (time.perf_counter() - began)
        return sorted(rules, key=lambda name: (-worth[name], name))
    finally:
        sample.unpersist()


def first_broken(rules: dict[str, str], order: list[str]) -> Column:
    """The name of the first broken rule in this order, or null; rules after it are not evaluated."""
    chain = F
    for name in order:
        chain = chain.when(F.expr(rules[name]), name)
    return chain if isinstance(chain, Column) else F.lit(None).cast("string")
