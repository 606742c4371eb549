"""Quality rules learned as a decision list and run as one Spark expression.

Five statistics describe a text. ``learn_rules`` grows a list of rules, each
a conjunction of thresholds such as ``upper_share > 0.62``, by sequential
covering: a rule is grown condition by condition on two thirds of the
labelled rows (best information gain), pruned on the rest, and the rows that
it covers leave the search for the next one. ``reject`` turns the list into
an ordered ``CASE WHEN``. Both learning and scoring are DataFrame operations;
only counts per threshold reach the driver.

Null texts count as empty. Texts without words have zero statistics and fail
the minimum length. Without labels of both kinds no rule is learned, and only
the fixed limits reject.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SOLID = r"[^\x20\x09-\x0D]"
FEATURES = ("symbols_per_word", "repeat_share", "dup_lines_per_word", "upper_share", "word_length")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Each window becomes one long: its hash, with the low bits replaced by its
    position. Sorting puts equal windows side by side. As long texts leave few
    bits for the hash, the words of neighbours with equal ones are compared.
    """

    def window_keys(bits: Column) -> Column:
        key = lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits)
        keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: key(i).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(keys), lambda ordered: twins(ordered, bits))

    def twins(ordered: Column, bits: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        word = lambda x, k: F.get(words, x.bitwiseAND(mask).cast("int") + k)

        def equal(x: Column, y: Column) -> Column:
            alike = F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
            return alike & (word(x, 0) == word(y, 0)) & (word(x, 1) == word(y, 1)) & (word(x, 2) == word(y, 2))

        same = F.filter(ordered, lambda x, j: equal(F.get(ordered, j - 1), x) | equal(F.get(ordered, j + 1), x))
        return _let(F.sort_array(F.transform(same, lambda x: x.bitwiseAND(mask))), covered)

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, j + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.when(F.size(words) > 3, _let(F.length(F.bin(F.size(words))), window_keys)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the whole input row as a struct) with its counts and the features that rules may test."""
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda other: F.length(F.regexp_replace(body, other, "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(SOLID))
    words = F.filter(F.split(body, SPACE + "+"), lambda w: w != "")
    counts = F.struct(
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeat_words(w).alias("repeated"))).alias("words"),
        count(SPACE + "+").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        count("[^A-Z]+").alias("n_upper"),
    )
    # A generator: filters on its columns stay above it, so each text is read once.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.inline(F.array(counts)))
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return rows.select(
        "doc", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("words.repeated").alias("n_repeat_words"), "n_upper"
    ).select(
        "*",
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("n_repeat_words").alias("repeat_share"),
        per_word("n_dup_lines").alias("dup_lines_per_word"),
        F.coalesce(F.try_divide(F.col("n_upper"), F.col("word_chars")), F.lit(0.0)).alias("upper_share"),
        per_word("word_chars").alias("word_length"),
    )


def fails_limits(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """The fixed limits: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Features of at most ``max_rows`` labelled documents (those of lowest id hash), ``bad`` 1 for quality 0.

    The bound keeps the labels small enough to broadcast, so texts are not shuffled.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    some = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    mine = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    stats = text_statistics(mine).where(~fails_limits())
    return stats.select(*FEATURES, (F.col("doc.quality") == 0).cast("int").alias("bad"), (F.xxhash64("doc.doc_id", F.lit(7)) % 3 == 0).alias("prune"))


def learn_rules(
    stats: DataFrame, max_conditions: int = 3, min_precision: float = 0.9, min_rows: int = 10, steps: int = 40
) -> list[Rule]:
    """Rules that pick out ``bad`` rows, in the order in which they were found.

    Candidate thresholds are ``steps`` quantiles of each feature, over all rows
    that the growing rule still covers and over the bad ones among them, so that
    rare kinds can be singled out. A rule is taken if at least ``min_precision``
    of the rows that it covers in the pruning part are bad; else the next one
    has to start with another feature or direction. Learning ends when no such
    rule is left.
    """
    stats = stats.persist()
    rules: list[Rule] = []
    left, failed = stats, set()
    while True:
        grown = _grow(left.where("NOT prune"), steps, max_conditions, min_rows, failed)
        if not grown:
            break
        # Centered first, so that the rule that is judged is the one that is used.
        if rule := _prune(left.where("prune"), _center(left.where("NOT prune"), grown), min_precision):
            rules.append(rule)
            left, failed = left.where(~covers(rule)), set()
        else:
            failed.add((grown[0].feature, grown[0].above))
    stats.unpersist()
    return rules


def _cuts(rows: DataFrame, steps: int) -> list[list[float]]:
    """Quantiles of each feature, over all rows and over the bad ones."""
    at = [(i + 1) / (steps + 1) for i in range(steps)]
    found = rows.agg(*[F.percentile_approx(x, at) for f in FEATURES for x in (F.col(f), F.when(F.col("bad") == 1, F.col(f)))]).first()
    return [sorted({*(every or []), *(bad or [])}) for every, bad in zip(found[::2], found[1::2])]


def _thresholds_below(value: Column, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value)) if thresholds else F.lit(0)


def _grow(rows: DataFrame, steps: int, max_conditions: int, min_rows: int, failed: set[tuple[str, bool]]) -> Rule:
    """The rule of best gain, condition by condition, whose first one is of no feature and direction in ``failed``."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        inside = rows.where(covers(rule)) if rule else rows
        cuts = _cuts(inside, steps)
        bins = F.array(*[_thresholds_below(F.col(f), c) for f, c in zip(FEATURES, cuts)])
        found = inside.select("bad", F.posexplode(bins).alias("f", "bin")).groupBy("f", "bin").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()
        n, bad = (sum(r[k] for r in found if r["f"] == 0) for k in ("n", "bad"))
        if not bad or bad == n:
            break
        best, gain = None, 1e-9
        for f, thresholds in enumerate(cuts):
            for k, t in enumerate(thresholds):
                over = [(r["n"], r["bad"]) for r in found if r["f"] == f and r["bin"] > k]
                high = (sum(x[0] for x in over), sum(x[1] for x in over))
                for above, (m, hit) in ((True, high), (False, (n - high[0], bad - high[1]))):
                    if not rule and (FEATURES[f], above) in failed:
                        continue
                    if hit and m >= min_rows and (g := hit * (math.log2(hit / m) - math.log2(bad / n))) > gain:
                        best, gain = Condition(FEATURES[f], above, t), g
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The shortest start of ``rule`` that is as precise on fresh rows as any, or nothing if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.sum(F.when(covers(s), x).otherwise(0)) for s in starts for x in (F.lit(1), F.col("bad"))]
    counts = [x or 0 for x in rows.agg(*sums).first()]
    # One bad and one good row added to each count: a rule that covers few rows is trusted less.
    precise = [(counts[2 * k + 1] + 1) / (counts[2 * k] + 2) for k in range(len(starts))]
    best = max(range(len(starts)), key=lambda k: (round(precise[k], 3), -k))
    return starts[best] if precise[best] >= min_precision else ()


def _center(rows: DataFrame, rule: Rule) -> Rule:
    """Move each threshold halfway to the bad rows behind it, so that good rows just over the edge are spared."""
    edges = [F.percentile_approx(c.feature, 0.05 if c.above else 0.95) for c in rule]
    found = rows.where(covers(rule) & (F.col("bad") == 1)).agg(*edges).first()
    return tuple(Condition(c.feature, c.above, (c.threshold + x) / 2 if x is not None else c.threshold) for c, x in zip(rule, found))


def covers(rule: Rule) -> Column:
    out = rule[0].column()
    for condition in rule[1:]:
        out = out & condition.column()
    return out


def keep(rules: list[Rule]) -> Column:
    """The decision list: false from the first limit or rule that covers a row, else true."""
    out = F.when(fails_limits(), F.lit(False))
    for rule in rules:
        out = out.when(covers(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: its counts, whether it fails the fixed limits, and the verdict."""
    return text_statistics(docs.select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails_limits().alias("base_failed"), keep(rules).alias("kept")
    )


def kept_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that the decision list keeps, with all their columns."""
    return text_statistics(docs).where(keep(rules)).select("doc.*")
