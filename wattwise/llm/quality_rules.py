"""Quality rules: a decision list of threshold conditions learned from labelled documents.

Sequential covering builds the list.  Each rule starts empty and takes, one
at a time, the condition that best separates the bad documents it still
covers from the good ones.  Conditions are then dropped from the end while a
held-back share of the labels does not get worse.  A rule is accepted only
if it is precise on that share, and the documents it catches leave the data
before the next rule is grown.  The result is an ordered Spark conditional
expression that names the rule a document breaks.

Everything runs on DataFrame functions.  The labelled documents are reduced
to counts per combination of threshold bins, and each step of the search is
one aggregation of that table; the driver sees a histogram of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import let, stored, word_array

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: At most this many labelled documents, chosen by a hash of their id, fit the rules.
LABELLED_ROWS = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 3
#: Share of bad documents among those that a rule catches, on the labels held back.
PRECISION = 0.95
#: Bad documents that a rule has to catch on the labels it is grown on.
SUPPORT = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = [
    "word_length",
    "symbol_share",
    "duplicate_line_share",
    "repeat_share",
    "upper_share",
    "digit_share",
    "mark_share",
    "stutter_share",
]


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.6g}"

    def holds(self, value: Column) -> Column:
        return value > F.lit(self.limit) if self.above else value <= F.lit(self.limit)


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW words that the text holds more than once.

    Runs are compared by hash.  Where any repeat, they are sorted with their
    places, and the covered places are counted without overlap.
    """
    last = F.size(words) - WINDOW
    runs = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))

    def covered(sorted_runs: Column) -> Column:
        same = lambda x, i: F.get(sorted_runs, i)["run"].eqNullSafe(x["run"])
        again = F.filter(sorted_runs, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.sort_array(F.transform(again, lambda x: x["place"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b
        ))

    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("run"), i.alias("place"))))
    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(placed(h), covered)).otherwise(0))


def _characters(text: Column) -> Column:
    """How many characters of each counted class a text holds, from what is left of it without plain letters."""
    count = lambda rest, kind: F.length(F.regexp_replace(rest, f"[^{kind}]+", ""))
    return let(F.regexp_replace(text, r"[a-z\x20]+", ""), lambda rest: F.struct(
        count(rest, r"#*$%&|<>").alias("symbols"),
        count(rest, r"\p{Lu}").alias("upper"),
        count(rest, r"0-9").alias("digits"),
        count(rest, r"!?").alias("marks"),
    ))


def text_measures(text: Column) -> Column:
    """A struct of the counts and shares of one text; a null text counts as empty."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column) -> Column:
        stutter = F.size(F.filter(F.transform(words, lambda w, i: w == F.get(words, i + 1)), lambda same: same))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            stutter.alias("stutter"),
        )

    def shares(x: Column) -> Column:
        words, chars = F.greatest(x["w"]["n_words"], F.lit(1)), F.greatest(x["w"]["word_chars"], F.lit(1))
        line_count = F.size(x["lines"])
        repeated_lines = line_count - F.size(F.array_distinct(x["lines"]))
        return F.struct(
            x["w"]["n_words"].alias("n_words"),
            x["w"]["word_chars"].alias("word_chars"),
            x["c"]["symbols"].cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            x["w"]["n_repeat_words"].alias("n_repeat_words"),
            (x["w"]["word_chars"] / words).alias("word_length"),
            (x["c"]["symbols"] / words).alias("symbol_share"),
            (repeated_lines / F.greatest(line_count, F.lit(1))).alias("duplicate_line_share"),
            (x["w"]["n_repeat_words"] / words).alias("repeat_share"),
            (x["c"]["upper"] / chars).alias("upper_share"),
            (x["c"]["digits"] / chars).alias("digit_share"),
            (x["c"]["marks"] / words).alias("mark_share"),
            (x["w"]["stutter"] / words).alias("stutter_share"),
        )

    parts = F.struct(
        let(word_array(whole), counted).alias("w"),
        lines.alias("lines"),
        _characters(whole).alias("c"),
    )
    return let(parts, shares)


def base_failed(measures: Column) -> Column:
    """The fixed part of the verdict: too few words, or too many in repeated runs."""
    repeated = 100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"]
    return (measures["n_words"] < MIN_WORDS) | repeated


def broken_rule(rules: list[Rule], measures: Column) -> Column:
    """The first rule of the list that a document breaks, as text, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        caught = F.lit(True)
        for c in rule:
            caught = caught & c.holds(measures[c.measure])
        verdict = F.when(caught, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def labelled_measures(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The measures and label of up to LABELLED_ROWS labelled documents.

    Null labels are left out, and of several labels for one id the lowest
    counts.  The chosen ids are broadcast; their number is bounded.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("good")).dropna()
    chosen = known.groupBy("id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    joined = rows.join(F.broadcast(chosen), "id")
    return joined.select("id", (F.col("good") > 0).alias("good"), text_measures(F.col("text")).alias("m")).select("id", "good", "m.*")


def learn_rules(rows: DataFrame) -> list[Rule]:
    """Learn the decision list from rows of measures with the boolean ``good``.

    Rows that fail the base rule are left out, as no further rule is needed
    for them.  Without labelled rows of both kinds the list is empty.
    """
    rows = stored(rows, "labelled").where(~base_failed({c: F.col(c) for c in COUNTS}))
    edges = _edges(rows)
    if not edges:
        return []
    bins = [_edges_below(F.col(m), edges[m]).alias(m) for m in MEASURES]
    held = (F.pmod(F.xxhash64(F.lit("held"), "id"), F.lit(3)) == 0).alias("held")
    binned = rows.select("good", held, *bins).groupBy("held", *MEASURES)
    table = binned.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    table = stored(table.coalesce(1), "label-counts")
    rules: list[Rule] = []
    left = table
    while len(rules) < MAX_RULES:
        rule = _prune(left.where("held"), _grow(left.where("not held"), edges), edges)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~_caught(rule, edges))
    return rules


def _edges_below(value: Column, edges: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value))


def _edges(rows: DataFrame) -> dict[str, list[float]]:
    """Candidate limits of each measure: quantiles of the bad documents, and the tails of the good ones."""
    bad, good = [k / 16 for k in range(16)], [0.0, 0.001, 0.01, 0.05, 0.5, 0.95, 0.99, 0.999, 1.0]
    cut = lambda m, keep, at: F.percentile_approx(F.when(keep, F.col(m)), F.array(*map(F.lit, at)), F.lit(10_000))
    found = rows.agg(*(cut(m, keep, at).alias(f"{m}:{k}") for m in MEASURES for k, (keep, at) in enumerate(((~F.col("good"), bad), (F.col("good"), good))))).first()
    if any(found[f"{m}:{k}"] is None for m in MEASURES for k in (0, 1)):
        return {}
    return {m: sorted({float(x) for k in (0, 1) for x in found[f"{m}:{k}"]}) for m in MEASURES}


def _caught(rule: Rule, edges: dict[str, list[float]]) -> Column:
    """The rule over binned measures: bin k holds the values above exactly k edges."""
    caught = F.lit(True)
    for c in rule:
        place = edges[c.measure].index(c.limit)
        caught = caught & ((F.col(c.measure) > place) if c.above else (F.col(c.measure) <= place))
    return caught


def _histogram(table: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in MEASURES)))
    sums = table.select(values.alias("v"), "good", "bad").groupBy("v").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return {(r["v"]["measure"], r["v"]["bin"]): (r["good"], r["bad"]) for r in sums.collect()}


def _grow(table: DataFrame, edges: dict[str, list[float]]) -> Rule:
    """Add the condition with the best precision, counted as (bad + 1) / (all + 2), until no good document is covered."""
    rule: Rule = ()
    best_score = 0.0
    while len(rule) < MAX_CONDITIONS:
        counts = _histogram(table.where(_caught(rule, edges)))
        options = []
        for m in MEASURES:
            total = [sum(counts.get((m, b), (0, 0))[k] for b in range(len(edges[m]) + 1)) for k in (0, 1)]
            below = [0, 0]
            for b, limit in enumerate(edges[m]):
                below = [x + y for x, y in zip(below, counts.get((m, b), (0, 0)), strict=True)]
                for above, (good, bad) in ((False, below), (True, [t - x for t, x in zip(total, below, strict=True)])):
                    if bad >= SUPPORT:
                        options.append(((bad + 1) / (good + bad + 2), bad, -good, Condition(m, above, limit)))
        top = max(options, key=lambda x: x[:3], default=None)
        if top is None or top[0] <= best_score:
            break
        best_score, rule = top[0], (*rule, top[3])
        if top[2] == 0:
            break
    return rule


def _prune(table: DataFrame, rule: Rule, edges: dict[str, list[float]]) -> Rule:
    """Keep the shortest start of the rule that is as precise as any on the labels held back; none below PRECISION."""
    if not rule:
        return ()
    starts = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.sum(F.when(_caught(r, edges), F.col(c))).alias(f"{c}{k}") for k, r in enumerate(starts) for c in ("good", "bad")]
    row = table.agg(*sums).first()
    precision = [(row[f"bad{k}"] or 0) / max(1, (row[f"good{k}"] or 0) + (row[f"bad{k}"] or 0)) for k in range(len(starts))]
    best = max(precision)
    return starts[precision.index(best)] if best >= PRECISION else ()


def quality_verdicts(docs: DataFrame, rules: list[Rule], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the learned rule it breaks.

    Null, empty and blank texts have no words and fail the base rule.
    """
    m = let(text_measures(F.col(text_column)), lambda m: F.struct(
        *(m[c].alias(c) for c in COUNTS), base_failed(m).alias("base_failed"), broken_rule(rules, m).alias("broken_rule")
    ))
    verdict = docs.select(F.col(id_column), m.alias("m"))
    kept = ~F.col("m.base_failed") & F.col("m.broken_rule").isNull()
    return verdict.select(id_column, *(f"m.{c}" for c in COUNTS), "m.base_failed", kept.alias("kept"), "m.broken_rule")


def passes(rules: list[Rule], text: Column) -> Column:
    """Whether a text passes the base rule and every learned rule."""
    return let(text_measures(text), lambda m: ~base_failed(m) & broken_rule(rules, m).isNull())
