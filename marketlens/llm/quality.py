"""Text quality by a sparse rule ensemble.

Statistics of each text feed a small random forest; every path from a root to a node of its trees is
a rule, a conjunction of comparisons. A logistic regression with an L1 penalty weighs the rules and
drops most of them. What stays is compiled into one Spark column expression, so scoring needs no
model files and can be read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import map_rows, stored

STATISTICS = (
    "words", "word_length", "distinct_words", "commonest_word", "capital_letters", "digits", "symbols",
    "sentence_ends", "bare_words", "shouted_words", "symbol_tokens", "short_lines", "repeated_lines",
    "line_words", "bytes_per_letter",
)

_NO_CAPITALS = bytes(range(0x41, 0x5B))
_NO_DIGITS = bytes(range(0x30, 0x3A))
_NO_ENDS = b".!?"
_NO_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,!?'\"-:;()")


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; all are 0 for an empty one.

    All but the first two, the words per line and the bytes per letter are shares from 0 to 1.
    """
    data = text.encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), sum(map(len, words))

    def share(characters: bytes) -> float:
        return (len(data) - len(data.translate(None, characters))) / size

    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    bare = symbols = shouted = 0
    for word, times in counts.items():
        if word.isalpha():
            bare += times
        if word.isupper() and len(word) > 2:
            shouted += times
        if not word.strip(_NO_SYMBOLS) or word[-1:] in b"#$%&*|":
            symbols += times
    return (
        float(n), size / n, len(counts) / n, max(counts.values()) / n, share(_NO_CAPITALS), share(_NO_DIGITS),
        share(_NO_SYMBOLS), share(_NO_ENDS), bare / n, shouted / n, symbols / n,
        sum(len(line.split(None, 4)) < 5 for line in lines) / len(lines),
        1 - len(set(lines)) / len(lines), n / len(lines), len(data) / len(text))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one column per statistic, for every row; NULL texts count as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_rows(texts, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS),
                    lambda rows: ((doc_id, *statistics(text)) for doc_id, text in rows))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether it must exceed the bound, bound)."""

    conditions: frozenset[tuple[str, bool, float]]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, bound in sorted(self.conditions):
            holds = holds & (F.col(name) > bound if above else F.col(name) <= bound)
        return holds


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of quality 1 as an expression over the statistics' columns."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


_SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$")


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root to a node in a forest's printed description (``toDebugString``)."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := _SPLIT.match(line):
            indent, _, feature, comparison, bound = found.groups()
            while path and path[-1][0] >= len(indent):
                path.pop()
            path.append((len(indent), (STATISTICS[int(feature)], comparison == ">", float(bound))))
            rules.add(Rule(frozenset(condition for _, condition in path)))
        elif line.lstrip().startswith("Tree "):
            path = []
    return rules


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              training_rows: int = 50_000, seed: int = 7) -> RuleEnsemble:
    """Learn from rows with the statistics and a ``label`` of 0 or 1; other labels are ignored.

    At most about ``training_rows`` labelled rows are used, drawn evenly by a hash of their id. With
    fewer than two classes the score is their constant share (0.5 without any row).
    """
    labelled = labelled.where("label in (0, 1)")
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(0.0 if not n else 10.0 if good else -10.0, {})
    if n > training_rows:
        drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
        labelled = labelled.where(drawn < int(1_000_000 * training_rows / n))
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        labelled.select(*STATISTICS, F.col("label").cast("double").alias("label"))).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda rule: sorted(rule.conditions))
    if not rules:
        rows.unpersist()
        return RuleEnsemble(math.log(good / (n - good)), {})
    held = [rule.column().cast("double").alias(f"r{k}") for k, rule in enumerate(rules)]
    table = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(
        rows.select("label", *held)).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(table)
    rows.unpersist()
    return RuleEnsemble(float(fitted.intercept), {
        rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w})


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", **options) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``label_col``, for some documents. Neither the id nor any other
    column of ``docs`` enters the score, only the text.
    """
    known = stored(text_statistics(docs), "text-statistics")
    wanted = labels.select("doc_id", F.col(label_col).alias("label"))
    return known.select("doc_id", fit_rules(known.join(wanted, "doc_id"), **options).score().alias("score"))
