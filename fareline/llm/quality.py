"""Quality rules as a ledger: every rule is measured once, its failure is one bit, and policies read the bits.

The ledger keeps the measurements and the failure bits of each document. A policy is a named set of rules; applying
another version of it, or asking what a rule costs, is bitwise arithmetic on the ledger and reads no text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .words import covered, per_text, slices

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8

#: A rule's place is its bit; new rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "20 * n_dup_lines > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_short", "repeated_words"))
STRICT = Policy("strict-1", tuple(RULES))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    symbol, columns = np.zeros(256, bool), []
    symbol[list(b"#*$%&|<>")] = True
    for first, words in slices(texts):
        n = len(words.bounds) - 1
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        begins = (words.data & 0xC0) != 0x80  # the first byte of each code point
        hashes, at = words.ngrams(WINDOW)
        keys = hashes ^ (words.rows()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # apart for each text
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeats = covered(at[counts[which] > 1], WINDOW, len(words.hashes))
        lines = []
        for text in texts.slice(first, n).to_pylist():
            full = [x for x in text.split("\n") if x.strip(" \t\v\f\r")] if text and "\n" in text else ()
            lines.append(len(full) - len(set(full)))
        columns.append((np.diff(words.bounds), per_text(begins & (inside[:-1].cumsum() > 0), words.offsets),
                        per_text(symbol[words.data], words.offsets), lines, per_text(repeats, words.bounds)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([c[i] for c in columns]) if columns else [], pa.int64())
                                       for i in range(len(MEASURES))], MEASURES)


measure = _measure.asNondeterministic()  # evaluated once, however many rules read it


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Append to each document its measurements and `failed_rules`, one bit for each rule of `RULES`.

    A null or empty text has no words and fails `too_short`. Columns of `docs` named like an appended one are replaced.
    """
    measured = docs.drop(*MEASURES, "failed_rules").withColumn("_measures", measure("text"))
    measured = measured.select("*", "_measures.*").drop("_measures")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents it fails, and documents kept if the policy went without it.

    Counts the distinct failure patterns first, of which there are at most 2 to the number of rules.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    seen = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    sums = patterns.agg(*[F.struct(count(seen.bitwiseAND(F.lit(Policy(r, (r,)).mask)) != 0).alias("n_failed"),
                                   count(seen == Policy(r, (r,)).mask).alias("n_only"),
                                   count(seen == 0).alias("n_kept")).alias(r) for r in policy.rules])
    rows = sums.select(F.explode(F.map_from_arrays(F.array(*map(F.lit, policy.rules)), F.array(*map(F.col, policy.rules)))).alias("rule", "c"))
    return rows.select(F.lit(policy.version).alias("version"), "rule", "c.n_failed", (F.col("c.n_kept") + F.col("c.n_only")).alias("n_kept_without"))
