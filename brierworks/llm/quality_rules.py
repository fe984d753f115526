"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering learns one rule after the other. A rule grows by the threshold
condition that best separates low-quality texts among those still uncovered, is pruned
on texts that took no part in growing it, and joins the list if it is precise enough
there. The list becomes one ordered Spark conditional expression. All of it runs on
built-in functions: a growing step bins the statistics of the rows that the rule still
covers, so it finds a rare kind of low quality far out in a tail too, and counts each
bin; the driver sees a few rows per statistic.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brierworks.llm.text_columns import BLANK_CLASS, let
from brierworks.session import materialize, release

WINDOW = 5

# What the rules may test, as expressions over the counted statistics.
MEASURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, and counts over the whole text (0 for null):
    ``n_words`` (between ASCII blanks), ``word_chars``, ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words inside five-word windows that occur more than once)."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANK_CLASS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK_CLASS}]"))
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words")))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                 "n_repeat_words")]
    return docs.select(
        *kept, counted.alias("__counted"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ).select(*kept, "__counted.n_words", "__counted.word_chars", "n_symbols", "n_dup_lines",
             "__counted.n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return let(placed, lambda p: let(F.array_sort(F.transform(
            F.filter(p, lambda x, i: (F.coalesce(F.get(p, i - 1)["hash"] == x["hash"], F.lit(False))
                                      | F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False)))),
            lambda x: x["place"])), spread))

    def spread(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1), x + WINDOW) - x))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) > WINDOW, let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))).otherwise(F.lit(0))


def base_failed() -> Column:
    """Texts that no learned rule can save: too short, or a fifth of it repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 24,
                least_precision: float = 0.9, least_covered: int = 3) -> list[list[Condition]]:
    """Rules that recognise low quality, from statistics with a ``quality`` of 0 or 1.

    Rows with another or no ``quality`` are left out; without rows of both kinds there
    are no rules. Two thirds of the rows (by hash) grow rules, the others prune them. A
    rule is a conjunction of conditions; equal gains go to the first measure by name.
    Conditions that narrow an earlier one do not count towards ``max_conditions``.
    """
    names = sorted(MEASURES)
    rows = materialize(labelled.where("quality in (0, 1)").select(
        (F.col("quality") == 0).cast("bigint").alias("bad"),
        (F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) > 0).alias("growing"),
        *[F.expr(MEASURES[m]).alias(m) for m in names]), "measures")
    rules: list[list[Condition]] = []
    left = rows
    growing = rows.where("growing")
    for _ in range(max_rules):
        grown: list[Condition] = []
        inside = growing
        while best := _best_condition(inside, names, bins):
            if len({(c.measure, c.above) for c in [*grown, best]}) > max_conditions:
                break
            grown.append(best)
            inside = inside.where(_holds(best))
        kept = _prune(left.where("not growing"), grown, least_precision, least_covered)
        if not grown:
            break
        # Also a rule that fails on the other rows has used up those it was grown for.
        growing = growing.where(~_all(kept or grown))
        if kept:
            rules.append(kept)
            left = left.where(~_all(kept))
    release(rows)
    return rules


def _holds(condition: Condition) -> Column:
    """The condition over measures that are already columns."""
    measure, above, threshold = condition
    return F.col(measure) > threshold if above else F.col(measure) <= threshold


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & _holds(condition)
    return out


def _best_condition(rows: DataFrame, names: list[str], bins: int) -> Condition | None:
    """The condition with the largest information gain over the low-quality rows. It cuts
    at a quantile of all rows, or right below or above one of the low-quality rows."""
    shares = [i / bins for i in range(bins + 1)]
    cuts = rows.agg(*[c for m in names for c in (
        F.percentile_approx(m, shares, 10_000).alias(m),
        F.percentile_approx(F.when(F.col("bad") == 1, F.col(m)), shares, 10_000).alias(f"bad_{m}"))]).first()
    if cuts[f"bad_{names[0]}"] is None:
        return None
    thresholds = {m: sorted({*cuts[m], *cuts[f"bad_{m}"], *(math.nextafter(t, -math.inf) for t in cuts[f"bad_{m}"])})
                  for m in names}

    def binned(m: str) -> Column:
        return F.size(F.filter(F.lit(thresholds[m]), lambda t: t < F.col(m)))

    # A histogram per measure, each from its own scan: no row is multiplied.
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(m).alias("measure"), binned(m).alias("bin"))
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("rows")) for m in names]).collect()
    table = {m: sorted((r["bin"], r["bad"], r["rows"]) for r in counts if r["measure"] == m) for m in names}
    all_bad = sum(bad for _, bad, _ in table[names[0]])
    all_rows = sum(n for _, _, n in table[names[0]])
    if all_bad in (0, all_rows):
        return None
    best, found = 1e-9, None
    for m in names:
        bad = total = 0
        for cut, more_bad, more in table[m][:-1]:
            bad, total = bad + more_bad, total + more
            for above, b, n in ((False, bad, total), (True, all_bad - bad, all_rows - total)):
                gain = b * (math.log2(b / n) - math.log2(all_bad / all_rows)) if b else 0
                if gain > best:
                    best, found = gain, Condition(m, above, thresholds[m][cut])
    return found


def _prune(rows: DataFrame, grown: list[Condition], least_precision: float,
           least_covered: int) -> list[Condition]:
    """The beginning of the rule that does best on rows it was not grown on, if any
    beginning is precise enough there."""
    if not grown:
        return []
    starts = [grown[:i + 1] for i in range(len(grown))]
    counts = rows.agg(*[c for i, s in enumerate(starts) for c in (
        F.count_if(_all(s)).alias(f"n{i}"), F.count_if(_all(s) & (F.col("bad") == 1)).alias(f"bad{i}"))]).first()
    able = [(2 * counts[f"bad{i}"] / counts[f"n{i}"] - 1, counts[f"bad{i}"], -i) for i in range(len(starts))
            if counts[f"n{i}"] >= least_covered and counts[f"bad{i}"] >= least_precision * counts[f"n{i}"]]
    return starts[-max(able)[2]] if able else []


def decision(rules: list[list[Condition]]) -> tuple[Column, Column]:
    """The list as ordered conditional expressions: whether a text stays, and the number
    of the first rule that rejects it (null if none)."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        number = F.when(holds, F.lit(i)).otherwise(number)
    return number.isNull(), number


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of :func:`text_statistics`, and ``base_failed``, ``kept`` (false for
    texts that fail the base check or a learned rule) and ``rule`` (the rejecting one).

    ``labels (doc_id, quality)`` covers some of the documents; rules are learned from those
    that pass the base check. Null and empty texts have
    no words, so they fail the base check.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    quality = labels.select(F.col("doc_id").alias("labelled_id"), "quality")
    known = statistics.drop("quality").join(quality, F.col("doc_id") == F.col("labelled_id")).select(
        "doc_id", "quality", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    stays, rule = decision(learn_rules(known.where(~base_failed())))
    return statistics.select("*", base_failed().alias("base_failed"), (~base_failed() & stays).alias("kept"),
                             rule.alias("rule"))
