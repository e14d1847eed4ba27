"""Quality rules: a learned decision list over text statistics.

Rules are conjunctions of thresholds, such as "symbols per word above 0.8 and
mean word length below 9". Sequential covering learns them one by one from
labelled documents: a rule grows by the threshold that separates the classes
best, is pruned on rows kept aside, and the rows that it covers leave before
the next rule is learned. The list then runs as one conditional expression.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The rules are fitted to this many labelled documents at most, chosen by a hash of doc_id.
FIT_ROWS = 20_000
_BINS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Equal windows are adjacent once the windows' hashes are sorted with their
    places; each repeated window then counts its words up to the next one.
    """

    def windows(words: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - 2)), lambda word, i: F.struct(
                F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))

    def repeated(at: Column) -> Column:
        twins = F.filter(at, lambda x, k: F.coalesce(F.get(at, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(at, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return _let(_let(_let(words, windows), repeated), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts for every row of ``docs`` (doc_id, text); other
    columns are ignored. Null and empty texts have no words and all counts
    zero. Words end at white space; ``n_repeat_words`` are those in three-word
    windows that the text has twice or more, ``n_dup_lines`` the lines with a
    word that repeat an earlier line."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[^!?]+", "")).cast("long").alias("n_shouts"))


def base_failed() -> Column:
    """Texts that are too short or repeat themselves, whatever the rules say."""
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


#: What the rules may look at.
FEATURES: dict[str, str] = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self) -> Column:
        x = F.expr(FEATURES[self.feature])
        return x > self.value if self.above else x <= self.value


Rule = tuple[Threshold, ...]


def _holds(rule: Rule) -> Column:
    found = F.lit(True)
    for threshold in rule:
        found = found & threshold.holds()
    return found


def _counts(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Bad and good rows that each rule covers, in one pass."""
    row = rows.agg(*(F.coalesce(F.sum(F.when(_holds(rule) & (F.col("good") == good), 1)), F.lit(0))
                     for rule in rules for good in (0, 1))).first()
    return [(row[2 * k], row[2 * k + 1]) for k in range(len(rules))]


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """How much purer the covered rows are, in bits, times the bad ones among them."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _best_threshold(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[float, Threshold | None, int, int]:
    """The threshold of largest gain with the bad and good rows it covers.
    Rows carry the value and bin of each feature, so one count serves all
    thresholds. A threshold lies midway between an edge and the smallest value
    above it, so it covers just the rows that were counted."""
    count: Counter = Counter()
    least: dict[tuple[int, int], float] = {}
    for row in (rows.select("good", F.posexplode("bins").alias("feature", "at"))
                .groupBy("good", "feature", "at.bin").agg(F.count("*").alias("n"), F.min("at.value").alias("least")).collect()):
        count[row.good, row.feature, row.bin] = row.n
        least[row.feature, row.bin] = min(row.least, least.get((row.feature, row.bin), math.inf))
    best: tuple[float, Threshold | None, int, int] = (0.0, None, 0, 0)
    for k, (name, values) in enumerate(edges.items()):
        total = [sum(count[good, k, b] for b in range(len(values) + 1)) for good in (0, 1)]
        below = [0, 0]
        for b, value in enumerate(values):
            below = [below[good] + count[good, k, b] for good in (0, 1)]
            for above in (True, False):
                bad, good = (total[x] - below[x] if above else below[x] for x in (0, 1))
                if (gain := _gain(bad, good, *total)) > best[0]:
                    following = min((least[k, c] for c in range(b + 1, len(values) + 1) if (k, c) in least), default=value)
                    best = gain, Threshold(name, above, (value + following) / 2), bad, good
    return best


def _bin(x: Column, edges: list[float]) -> Column:
    """How many of the edges ``x`` exceeds."""
    return F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge < x))


def _with_bins(rows: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    """The rows with the value and bin of each feature, and the bins' edges, which hold equally many of these rows."""
    quantiles = rows.agg(*(F.percentile_approx(F.expr(x), [k / _BINS for k in range(_BINS)], 10_000).alias(name)
                           for name, x in FEATURES.items())).first()
    edges = {name: sorted(set(quantiles[name] or [])) for name in FEATURES}
    return rows.withColumn("bins", F.array(*(
        F.struct(_bin(F.expr(x), edges[name]).alias("bin"), F.expr(x).cast("double").alias("value"))
        for name, x in FEATURES.items()))), edges


def learn_rules(labelled: DataFrame, most_thresholds: int = 3, least_precision: float = 0.9) -> list[Rule]:
    """Rules that each pick out bad rows, in the order learned, from text
    statistics with a column ``good`` (0 or 1); rows without it are ignored.

    Two thirds of the rows grow the rules and one third prunes them: a rule
    loses its last thresholds if it does better without. Learning ends when a
    new rule covers under three bad rows of those kept aside, or if less than
    ``least_precision`` of what it covers there is bad. Without bad or good rows
    there are no rules.
    """
    rows = stored(labelled.filter("good is not null")
                  .withColumn("aside", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "quality-labelled")
    rules: list[Rule] = []
    while True:
        left, edges = _with_bins(rows.filter(~_holds_any(rules)))
        rule: Rule = ()
        while len(rule) < most_thresholds:
            _, threshold, bad, good = _best_threshold(left.filter(~F.col("aside") & _holds(rule)), edges)
            if threshold is None:
                break
            rule = (*rule, threshold)
            if not good:
                break
        if not rule:
            break
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        checked = _counts(left.filter("aside"), shorter)
        worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in checked]
        k = max(range(len(shorter)), key=lambda k: (worth[k], -k))
        bad, good = checked[k]
        if bad < 3 or bad < least_precision * (bad + good):
            break
        rules.append(shorter[k])
    return rules


def _holds_any(rules: list[Rule]) -> Column:
    found = F.lit(False)
    for rule in rules:
        found = found | _holds(rule)
    return found


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: the first condition that holds decides."""
    found = F.when(base_failed(), False)
    for rule in rules:
        found = found.when(_holds(rule), False)
    return found.otherwise(True)


def fit(statistics: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Rules learned from the labels (doc_id, quality 0 or 1) of at most
    ``fit_rows`` documents with text statistics; those that fail the base
    conditions don't count."""
    chosen = (labels.filter("quality is not null").groupBy(F.col("doc_id").cast("long")).agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    return learn_rules(statistics.join(F.broadcast(chosen), "doc_id").filter(~base_failed()))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row's statistics with ``base_failed`` and ``kept``. The texts are
    read once; learning and judging use the stored statistics."""
    statistics = stored(text_statistics(docs), "quality-statistics")
    rules = fit(statistics, labels)
    return statistics.select("*", base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    return docs.join(judged(docs, labels).filter("kept").select("doc_id"), "doc_id", "left_semi")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and verdict."""
    found = judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")
