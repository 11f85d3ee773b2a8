"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

A document is kept when no rule rejects it.  The rules' verdict does not depend on
their order, their cost does: the cascade times each rule on a sample of documents,
counts what it rejects there, and asks the rules with the most rejections per second
first.  A `CASE` expression stops at the first rule that rejects.

Texts are taken whole.  Null and empty texts have no words and fail the base rule.
The operator adds columns and neither drops nor merges rows, so repeated rows and
rows with null ids stay as they are; other columns are untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import SPACES, let, read_table, words_of

#: Documents on which costs and selectivity are estimated.
SAMPLE_DOCUMENTS = 1000
SYMBOLS = "#*$%&|<>"

#: Rules over the text and the base metrics; each is true where the document is to be rejected.
RULES: dict[str, Callable[[Column], Column]] = {
    "word_length": lambda text: ~(F.col("word_chars") / F.col("n_words")).between(2.5, 12),
    "symbols": lambda text: F.col("n_symbols") > 0.1 * F.col("n_words"),
    "repeated_lines": lambda text: F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")),
    "repeated_words": lambda text: F.col("n_repeat_words") > 0.3 * F.col("n_words"),
    "capitals": lambda text: F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.4 * F.col("word_chars"),
    "exclamations": lambda text: F.length(text) - F.length(F.translate(text, "!", "")) > 0.3 * F.col("n_words"),
    "words_without_letters": lambda text: (
        F.size(F.filter(words_of(text), lambda w: ~w.rlike(r"\p{L}"))) > 0.3 * F.col("n_words")),
}


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of `width` words that the text has twice or more.

    Windows are compared by 64-bit hashes.  Only texts with an equal pair sort them.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        starts = let(ordered, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        # a window adds the words up to the next repeated window's start
        return let(starts, lambda r: F.aggregate(
            F.transform(r, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(r, k + 1) - i, F.lit(width)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    hashes = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, width)))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the base metrics: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    return docs.withColumns({
        "_counts": counted,
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_words": F.col("_counts.n_words"), "n_repeat_words": F.col("_counts.n_repeat_words")}).drop("_counts")


def order_rules(measured: DataFrame, rules: dict[str, Callable[[Column], Column]], text_col: str = "text") -> list[str]:
    """Rule names by rejections per second over the rows of `measured`, best first."""
    text, gain = F.coalesce(F.col(text_col), F.lit("")), {}
    for name, rule in rules.items():
        began = time.monotonic()
        rejected = measured.agg(F.count_if(rule(text))).first()[0]
        gain[name] = rejected / (time.monotonic() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def apply_cascade(docs: DataFrame, text_col: str = "text", rules: dict[str, Callable[[Column], Column]] | None = None,
                  sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add the metrics, `base_failed`, `rejected_by` (the first rule asked that rejects, else null) and `kept`."""
    rules = RULES if rules is None else rules
    text = F.coalesce(F.col(text_col), F.lit(""))
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = with_text_metrics(docs.select(text_col).sample(share, seed=7), text_col).where("n_words > 0").persist()
    order = order_rules(sample, rules, text_col)
    sample.unpersist()
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    first = F.when(F.col("base_failed"), F.lit("base"))
    for name in order:
        first = first.when(rules[name](text), F.lit(name))
    return (with_text_metrics(docs, text_col).withColumn("base_failed", base_failed)
            .withColumn("rejected_by", first).withColumn("kept", F.col("rejected_by").isNull()))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and verdict of every document."""
    judged = apply_cascade(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")
