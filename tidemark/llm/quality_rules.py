"""Quality rules learned from labelled texts as an ordered decision list.

Sequential covering: a rule for low quality grows by the threshold condition
with the best information gain until it covers no good text, is pruned on
held-out rows, and joins the list if it is precise enough there; the rows it
covers are set aside and the next rule grows. The list becomes one Spark
conditional expression. Everything runs as DataFrame functions; the Python
process only compares the summed counts.

A null text has no words. Rows without a label do not take part in learning;
repeated labels count as often as they occur. Without any labelled text the
list is empty and rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SPACE = r"\x20\x09-\x0D"

#: Statistics that conditions can test, as SQL over the counts of ``with_counts``.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def only(text: Column, characters: str) -> Column:
    """Number of the text's code points in a regular-expression character class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def repeated_words(windows: Column) -> Column:
    """Words covered by five-word windows that occur more than once, from the windows' hashes in order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.transform(F.array(placed), lambda s: F.filter(s, lambda x, i: F.coalesce(
        x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))))[0]
    places = F.array_sort(F.transform(again, lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-5).alias("last"))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        F.reduce(places, start, lambda s, p: F.struct(
            (s["words"] + F.least(F.lit(5), p - s["last"])).alias("words"), p.alias("last")))["words"])


def with_counts(documents: DataFrame) -> DataFrame:
    """The given columns and the text's counts: words, characters, symbols, lines, repeats."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    split = documents.withColumns({
        "words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""), "lines": lines,
        "word_chars": F.length(text) - only(text, SPACE),
        "n_symbols": only(text, "#*$%&|<>"), "n_capitals": only(text, "A-Z"), "n_marks": only(text, "!?"),
    })
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 4, F.lit(0))), lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, 5))))
    counted = split.withColumn("windows", windows)
    counts = {"n_words": F.size("words").cast("long"), "n_lines": F.size("lines").cast("long"),
              "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
              "n_repeat_words": repeated_words(F.col("windows")),
              **{name: F.col(name) for name in ("word_chars", "n_symbols", "n_capitals", "n_marks")}}
    # A generator, so that filters on the counts are not pushed into the expressions above and evaluated anew there.
    return counted.select(*documents.columns, F.inline(F.array(F.struct(*(c.alias(name) for name, c in counts.items())))))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def with_places(rows: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """Adds for each feature how many of its thresholds the value reaches."""
    return rows.withColumns({f"{name}_place": F.expr(
        f"size(filter(array({', '.join(f'{cut!r}D' for cut in cuts)}), cut -> cut <= {FEATURES[name]}))")
        for name, cuts in thresholds.items()})


def candidate_counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """(low, good) rows that each possible condition covers, from one count per feature, threshold interval and label."""
    places = ", ".join(f"struct('{name}' as feature, {name}_place as place)" for name in thresholds)
    found = {(r.feature, r.place, r.low): r.n for r in rows.select("low", F.expr(f"inline(array({places}))"))
             .groupBy("feature", "place", "low").agg(F.count("*").alias("n")).collect()}
    counts = {}
    for name, cuts in thresholds.items():
        for k, cut in enumerate(cuts):
            sums = {(low, above): sum(found.get((name, p, low), 0) for p in (range(k + 1, len(cuts) + 1) if above else range(k + 1)))
                    for low in (True, False) for above in (True, False)}
            for above in (True, False):
                counts[Condition(name, above, cut)] = sums[True, above], sums[False, above]
    return counts


def grown(rows: DataFrame, thresholds: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition of highest gain until no good row is covered or no condition helps."""
    rule: Rule = ()
    while len(rule) < longest:
        counts = candidate_counts(rows.where(matches(rule)), thresholds)
        low, good = (sum(x) for x in zip(*(counts[Condition(f, a, c[0])] for f, c in list(thresholds.items())[:1] for a in (True, False))))
        if not low or not good:
            break
        gain = {c: p * (log2(p / (p + n)) - log2(low / (low + good))) for c, (p, n) in counts.items() if p}
        best = max(gain, key=lambda c: (gain[c], c.feature, c.at_least, -c.threshold))
        if gain[best] <= 0:
            break
        rule += (best,)
    return rule


def learn(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, least_precision: float = 0.9,
          most_rules: int = 10, longest: int = 3) -> list[Rule]:
    """Rules for low quality among texts within the base limits.

    They are learned from at most ``most_labelled`` labelled documents, chosen by a hash of their id.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("low"))
              .orderBy(F.xxhash64("doc_id"), "low").limit(most_labelled))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by most_labelled
    rows = stored(with_counts(labelled).where(~base_failed()).drop("text").withColumn("held_out", F.xxhash64("doc_id", F.lit("prune")) % 3 == 0),
                  "labelled-statistics")
    steps = [k / 20 for k in range(1, 20)]
    cuts = rows.groupBy("low").agg(*(F.percentile_approx(F.expr(x), steps, 10_000).alias(f) for f, x in FEATURES.items())).collect()
    thresholds = {f: sorted({v for row in cuts for v in row[f] or []}) for f in FEATURES}
    if len(cuts) < 2:
        return []
    rows = stored(with_places(rows, thresholds), "labelled-places")
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.where(~reduce(lambda a, b: a | b, map(matches, rules), F.lit(False)))
        rule = grown(left.where("not held_out"), thresholds, longest)
        if not rule:
            break
        parts = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = left.where("held_out").agg(*(F.count_if(matches(p) & (F.col("low") == low)) for p in parts for low in (True, False))).first()
        scored = [(low / (low + good) if low + good else 0.0, low, -k) for k, (low, good) in enumerate(zip(counts[::2], counts[1::2]))]
        precision, low, place = max(scored)
        if precision < least_precision or low < 2:
            break
        rules.append(parts[-place])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over the counts: true keeps the text."""
    column = F
    for rule in rules:
        column = column.when(matches(rule), F.lit(False))
    return column.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed() -> Column:
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` of every row."""
    rules = learn(documents, labels)
    return with_counts(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base limits and the learned rules keep; all columns stay."""
    rules = learn(documents, labels)
    whole = F.struct(*documents.columns).alias("document")
    return (with_counts(documents.select(whole, "text")).where(~base_failed() & verdict(rules)).select("document.*"))
