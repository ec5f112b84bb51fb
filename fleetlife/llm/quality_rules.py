"""Learned quality rules: an ordered list of threshold conjunctions, applied as Spark expressions.

Statistics of each text are computed with built-in functions only.  The rules
are learned by sequential covering from labelled documents: a conjunction of
thresholds is grown on two thirds of them until it covers no good document,
pruned on the last third, and accepted while it stays precise there; what it
covers is then set aside for the next rule.  The result reads as a list
("reject if ..., else reject if ..., else keep") and runs as one CASE.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import let

_SPLIT = "[ \\t-\\r]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What the rules may test, each from the statistics of one text.
SHARES = ("mean_word_chars", "symbols_per_word", "upper_share", "mark_share", "digit_share",
          "dup_line_share", "repeat_word_share")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPLIT), "")


def _chars(text: Column, others: str) -> Column:
    """How many characters of ``text`` are left without those that match ``others``."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    The windows' hashes are sorted with their places, so equal ones meet as
    neighbours; a text of n words costs n log n, however repetitive it is.
    """
    def covered(places: Column) -> Column:
        gaps = F.zip_with(F.slice(places, 2, F.size(places)), F.slice(places, 1, F.size(places) - 1),
                          lambda b, a: F.least(b - a, F.lit(3)))
        return F.when(F.size(places) > 0, F.aggregate(gaps, F.lit(3), lambda s, g: s + g)).otherwise(0)

    def twins(keyed: Column) -> Column:
        n = F.size(keyed) - 1
        return F.flatten(F.array_compact(F.zip_with(
            F.slice(keyed, 1, n), F.slice(keyed, 2, n),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("i")))
    places = let(F.sort_array(windows), lambda s: F.sort_array(F.array_distinct(twins(s))))
    return F.when(F.size(words) > 3, let(places, covered)).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """One struct of counts for a text; a null text has no words and zero counts.

    Words are what stands between ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words in three-word windows found twice or more, the first included.
    """
    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"))

    def counts(t: Column) -> Column:
        return let(_words(t), lambda w: let(
            of_lines_of(t), lambda lines: F.struct(
                F.size(w).cast("long").alias("n_words"),
                _chars(t, _SPLIT).alias("word_chars"),
                _chars(t, "[^#*$%&|<>]+").alias("n_symbols"),
                lines["dup"].alias("n_dup_lines"),
                _repeated_words(w).alias("n_repeat_words"),
                lines["n"].alias("n_lines"),
                _chars(t, "[^\\p{Lu}]+").alias("n_upper"),
                _chars(t, "[^!?]+").alias("n_marks"),
                _chars(t, "[^0-9]+").alias("n_digits"))))

    def of_lines_of(t: Column) -> Column:
        return let(F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \\t-\\r]")), of_lines)

    return let(F.coalesce(text, F.lit("")), counts)


def shares(stats: Column) -> dict[str, Column]:
    """The figures that rules may test, by name; all are 0 for a text without words."""
    def per(a: str, b: str) -> Column:
        return F.when(stats[b] > 0, stats[a] / stats[b]).otherwise(0.0)

    parts = (("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_upper", "word_chars"),
             ("n_marks", "word_chars"), ("n_digits", "word_chars"), ("n_dup_lines", "n_lines"),
             ("n_repeat_words", "n_words"))
    return {name: per(*p) for name, p in zip(SHARES, parts)}


def base_failed(stats: Column) -> Column:
    """The fixed rule: too few words, or more than half of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


@dataclass(frozen=True)
class Threshold:
    """``name >= cut`` or, with ``above`` false, ``name < cut``."""
    name: str
    above: bool
    cut: float

    def holds(self, value):
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Threshold, ...]


def _holds(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for t in rule:
        out &= t.holds(table[t.name])
    return out


def _cuts(values: np.ndarray, steps: int) -> np.ndarray:
    """Candidate cuts, midway between neighbouring quantiles."""
    q = np.unique(np.quantile(values, np.linspace(0, 1, steps + 1)))
    return (q[1:] + q[:-1]) / 2


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, steps: int, depth: int) -> Rule:
    """Add the threshold of the highest information gain until only bad rows are covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < depth and (inside & ~bad).any() and (inside & bad).any():
        p0, n0 = (inside & bad).sum(), inside.sum()
        best = (1e-9, None, None)
        for name in sorted(table):
            for cut in _cuts(table[name][inside], steps):
                for above in (True, False):
                    t = Threshold(name, above, float(cut))
                    now = inside & t.holds(table[name])
                    p, n = (now & bad).sum(), now.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0
                    if gain > best[0]:
                        best = (gain, t, now)
        if best[1] is None:
            break
        rule, inside = (*rule, best[1]), best[2]
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The leading part of the rule that separates held-back rows best; the shorter of equals."""
    def worth(r: Rule) -> float:
        covered = _holds(r, table, len(bad))
        return (2 * (covered & bad).sum() - covered.sum()) / max(1, covered.sum())
    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)))


def cover(table: dict[str, np.ndarray], bad: np.ndarray, *, precision: float = 0.9,
          max_rules: int = 32, depth: int = 4, steps: int = 24) -> list[Rule]:
    """Sequential covering: rules for the bad rows, in the order in which they apply."""
    rules: list[Rule] = []
    part = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (left & bad & ~part).any():
        grow, held = left & ~part, left & part
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], steps, depth)
        if not rule:
            break
        rule = _prune(rule, {k: v[held] for k, v in table.items()}, bad[held])
        covered = _holds(rule, table, len(bad)) & left
        if (covered & held & bad).sum() < max(1, precision * (covered & held).sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000, seed: int = 7,
                **options) -> list[Rule]:
    """Learn the rules that reject documents labelled ``quality = 0``.

    The fit takes at most ``max_labelled`` labelled documents, chosen by a
    seeded hash of ``doc_id``; a document with several labels takes the lowest.
    Null labels are ignored.  Without labels of both kinds there are no rules.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_labelled))
    # Bounded by max_labelled rows of two numbers.
    stats = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", text_statistics(F.col("text")).alias("s")))
    rows = stats.select("doc_id", "quality", *(c.alias(k) for k, c in shares(F.col("s")).items())).collect()
    rows.sort(key=lambda r: tuple(r))
    bad = np.array([r["quality"] == 0 for r in rows], bool)
    if bad.all() or not bad.any():
        return []
    return cover({k: np.array([r[k] for r in rows], float) for k in SHARES}, bad, **options)


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """The place of the first rule that fits, from 1; null where none does."""
    named = shares(stats)
    out = None
    for k, rule in enumerate(rules, 1):
        fits = F.lit(True)
        for t in rule:
            fits = fits & t.holds(named[t.name])
        out = F.when(fits, k) if out is None else out.when(fits, k)
    return F.lit(None).cast("int") if out is None else out


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: its statistics, whether the fixed rule fails it, and the verdict.

    Reads ``doc_id`` and ``text`` only, so further columns cannot clash;
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
    s = F.col("s")
    return (stats.select("doc_id", "s", base_failed(s).alias("base_failed"), rejected_by(rules, s).alias("rule"))
            .select("doc_id", *(s[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                    "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    def passes(s: Column) -> Column:
        return ~base_failed(s) & rejected_by(rules, s).isNull()
    return docs.where(let(text_statistics(F.col("text")), passes))
