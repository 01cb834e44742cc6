"""Quality rules learned from labelled documents, as an ordered list of conditions.

``measure`` computes statistics of each text. ``learn_rules`` builds a decision list by
sequential covering: it grows a conjunction of thresholds that picks out rejected
documents, prunes it on documents that it didn't see, removes what the rule covers and
starts again. The list becomes one Spark CASE expression, and reads as text too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import stored
from rxlake.llm.text import words

WINDOW = 8
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
}
BINS = 16
MOST_RULES, MOST_CONDITIONS = 8, 4


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # value > threshold, else value <= threshold
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def test(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    test = F.lit(True)
    for condition in rule:
        test = test & condition.test()
    return test


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of each text, one row for each row of ``docs``.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts
    words within windows of 8 words that the text has twice or more. A NULL text has no
    words. Each step is a projection of its own, because expressions over arrays would
    otherwise compute their inputs again for every element. Store the result before
    filtering on it: a filter would move below these steps and repeat them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    steps = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), words(F.col(text_col)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    steps = steps.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    counts = [c for c in steps.columns if c != "hashes"]
    windows = F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW),
                          lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    steps = steps.select(*counts, F.when(F.size("hashes") > WINDOW, windows).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    steps = steps.select(*counts, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).alias("ordered"))
    same = lambda x, i: (F.get("ordered", i - 1)["window"] == x["window"]) | (F.get("ordered", i + 1)["window"] == x["window"])
    steps = steps.select(*counts, F.sort_array(F.transform(F.filter("ordered", same), lambda x: x["at"])).alias("starts"))
    fresh = F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    return steps.select(*counts, F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, b: a + b), F.lit(0))
                        .cast("long").alias("n_repeat_words"))


def _gain(covered: tuple[int, int], before: tuple[int, int]) -> float:
    """FOIL's information gain; each pair counts rejected and good documents."""
    (p, n), (p0, n0) = covered, before
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Add the condition with most gain until the rule covers no good document."""
    rule: Rule = ()
    names = list(FEATURES)
    while len(rule) < MOST_CONDITIONS:
        counts = (rows.where(_all(rule)).select("rejected", F.posexplode("bins").alias("feature", "bin"))
                  .groupBy("feature", "bin").agg(F.count_if("rejected").alias("p"), F.count_if(~F.col("rejected")).alias("n"))
                  .collect())
        table = {(r["feature"], r["bin"]): (r["p"], r["n"]) for r in counts}
        add = lambda cells: tuple(map(sum, zip((0, 0), *cells)))
        before = add(v for (feature, _), v in table.items() if feature == 0)
        if not before[0] or not before[1]:
            break
        options = []
        for f, name in enumerate(names):
            for b, threshold in enumerate(thresholds[name]):
                low = add(v for (feature, at), v in table.items() if feature == f and at <= b)
                high = (before[0] - low[0], before[1] - low[1])
                options += [(_gain(low, before), name, False, threshold), (_gain(high, before), name, True, threshold)]
        best = max(options, default=(0.0,))
        if best[0] <= 1e-9:
            break
        rule += (Condition(*best[1:]),)
    return rule


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` that does best on other documents, with what it covers there."""
    parts = [rule[:i + 1] for i in range(len(rule))]
    counts = rows.agg(*[F.count_if(_all(part) & (F.col("rejected") == kind)).alias(f"{kind}{i}")
                        for i, part in enumerate(parts) for kind in (True, False)]).first()
    covered = [(counts[f"True{i}"], counts[f"False{i}"]) for i in range(len(parts))]
    worth = lambda i: ((covered[i][0] - covered[i][1]) / max(1, sum(covered[i])), covered[i][0])
    best = max(range(len(parts)), key=worth)
    return parts[best], *covered[best]


def learn_rules(measured: DataFrame, precision: float = 0.95) -> list[Rule]:
    """Rules that pick out documents to reject, in order.

    ``measured`` has the columns of ``measure`` and a boolean ``rejected``. A third of the
    rows, by id, only prunes and tests: a rule stays if at least ``precision`` of what it
    covers there is rejected, and learning ends with the first that fails. Without
    labelled rows of both kinds there are no rules.
    """
    features = [F.expr(e).alias(name) for name, e in FEATURES.items()]
    cuts = measured.select(*features).agg(*[
        F.percentile_approx(name, [i / BINS for i in range(1, BINS)], 1000).alias(name) for name in FEATURES]).first()
    if cuts[0] is None:
        return []
    thresholds = {name: sorted(set(map(float, cuts[name]))) for name in FEATURES}
    bins = [sum(((F.expr(e) > t).cast("int") for t in thresholds[name]), F.lit(0)) for name, e in FEATURES.items()]
    rows = stored(measured.withColumns({"bins": F.array(*bins), "tests": F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0}),
                  "labelled")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = rows.where(~rejected_by(rules))
        rule = _grow(left.where("not tests"), thresholds)
        if not rule:
            break
        rule, right, wrong = _prune(rule, left.where("tests"))
        if not right or right < precision * (right + wrong):
            break
        rules.append(rule)
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list as one expression: the first rule that holds rejects the document."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(_all(rule), True)
    return verdict.otherwise(False) if rules else F.lit(False)


def describe(rules: list[Rule]) -> list[str]:
    return [" and ".join(map(str, rule)) for rule in rules]


def rules_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      most_labels: int = 10_000) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality: 0 to reject, 1 to keep).

    Uses ``most_labels`` labelled documents at most, those with the least hashes of their
    ids. Rows without an id or a quality are left out.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.max("quality") == 0).alias("rejected"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample.select("doc_id")), "doc_id")
    return learn_rules(stored(measure(known).join(F.broadcast(sample), "doc_id"), "measured"))


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document fails the base rules with fewer than 20 words, or if over 30% of its words
    lie in repeated windows. Others are kept unless a learned rule rejects them.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected_by(rules))
