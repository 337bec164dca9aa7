"""Quality rules with risk-controlled cutoffs, in Spark SQL functions alone.

Each text gets counts (words, characters in words, symbols, capitals, repeated
lines, words in repeated eight-word windows) and one *severity*: the largest of
its rates divided by what is plainly bad for that rate. Texts above a cutoff go.

The cutoff is chosen per stratum on labelled texts. Candidates are tested from
lenient to strict: a cutoff is certified when the exact binomial probability of
seeing so few good texts rejected, had the true false-rejection rate been
``max_false_rejection``, is at most the error level. Testing in a fixed order
and stopping at the first failure needs no correction within a stratum; the
error level is divided by the number of strata (Bonferroni), so that all
guarantees hold together with probability 1 - ``error``. Of the certified
cutoffs, the one that rejects most bad texts is used, the most lenient on ties.
A stratum with too few labelled texts certifies nothing and rejects nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewatch.operators.joins import materialize

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Candidate cutoffs of the severity, lenient to strict.
CUTOFFS = (8.0, 4.0, 2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where lambda functions use it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words under windows whose hash occurs at least twice among ``windows``."""

    def repeated(ordered: Column) -> Column:
        return F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"])
                        | (w["h"] == F.get(ordered, i + 1)["h"]))

    positions = F.sort_array(F.transform(
        _let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p")))), repeated),
        lambda w: w["p"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(positions, start, lambda s, p: F.struct(
        (p + WINDOW).alias("end"), (s["n"] + p + WINDOW - F.greatest(p, s["end"])).alias("n")), lambda s: s["n"])


def _repeat_words(words: Column) -> Column:
    """Number of words inside eight-word windows that occur twice or more in the text."""

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of twice as many words: each position with the one ``step`` further on."""
        return _let(hashes, lambda h: F.zip_with(
            h, F.slice(h, step + 1, F.size(h)), lambda x, y: F.xxhash64(x, y)))

    def from_hashes(hashes: Column) -> Column:
        windows = F.slice(joined(joined(joined(hashes, 1), 2), 4), 1, F.size(hashes) - WINDOW + 1)
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW,
                  _let(F.transform(words, lambda w: F.xxhash64(w)), from_hashes)).otherwise(0).cast("long")


def text_counts(text_col: str = "text") -> Column:
    """The counts of a text as one struct; a null text has none of anything.

    Computing them is the whole cost of the rules: store the struct, or use it
    once through ``passes``, instead of naming it in several expressions.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias(
                "n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias(
                "n_capitals"),
            F.size(lines).cast("long").alias("n_lines"))

    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                        lambda x: F.xxhash64(x))
    return _let(words, lambda w: _let(lines, lambda x: counts(w, x)))


def base_failed(counts: Column) -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def severity(counts: Column) -> Column:
    """The largest rate over what is plainly bad: one symbol for two words, half of the letters in capitals,
    half of the lines repeated, 30 % of the words in repeated windows. 0 without words."""
    def rate(part: str, whole: str, bad: float) -> Column:
        return F.when(counts[whole] > 0, counts[part] / counts[whole] / bad).otherwise(0.0)

    return F.greatest(rate("n_symbols", "n_words", 0.5), rate("n_capitals", "word_chars", 0.5),
                      rate("n_dup_lines", "n_lines", 0.5), rate("n_repeat_words", "n_words", 0.3))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exactly summed from logarithms of the terms."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), F.lit(0.0).alias("sum"))
    odds = F.log(F.lit(p / (1 - p)))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, lambda s, i: F.struct(
        (s["term"] + odds + F.log((n - i) / (i + 1))).alias("term"),
        (s["sum"] + F.exp(s["term"])).alias("sum")), lambda s: s["sum"])


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoff) from rows (stratum, severity, good); at most one cutoff for each stratum."""
    ladder = F.explode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("cutoff")
    over = F.col("severity") > F.col("cutoff")
    tested = labelled.select("stratum", "severity", "good", ladder).groupBy("stratum", "cutoff").agg(
        F.count_if("good").alias("n"), F.count_if(F.col("good") & over).alias("k"),
        F.count_if(~F.col("good") & over).alias("bad"))
    strata = tested.agg(F.count_distinct("stratum").alias("strata"))
    tested = tested.join(F.broadcast(strata))  # one row of totals
    # At or beyond the expected count the tail is far above any error level: no need to sum it.
    passed = F.when(F.col("k") >= F.col("n") * max_false_rejection, False).otherwise(
        binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= F.lit(error) / F.col("strata"))
    order = Window.partitionBy("stratum").orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    kept = tested.withColumn("certified", F.min(passed).over(order)).where("certified and bad > 0")
    return kept.groupBy("stratum").agg(F.max_by("cutoff", F.struct("bad", "cutoff")).alias("cutoff"))


def labelled_severities(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                        label_col: str = "quality") -> DataFrame:
    """(stratum, severity, good) of the labelled texts that pass the base rule; those that fail it are not a cutoff's to judge.

    ``counted`` has (id, stratum, counts), ``labels`` the id and 1 for good texts, 0
    for bad ones. Null ids and labels are left out, repeated label rows count
    once, and a null stratum is an empty one.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("good")).distinct()
    narrow = counted.where(~base_failed(F.col("counts"))).select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
        severity(F.col("counts")).alias("severity"))
    return narrow.join(known, "_id").select("stratum", "severity", "good")


def fit_cutoffs(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                label_col: str = "quality", **limits: float) -> DataFrame:
    """(stratum, cutoff) of each stratum that has one, stored; see ``labelled_severities`` for the arguments."""
    return materialize(certified_cutoffs(
        labelled_severities(counted, labels, id_col, stratum_col, label_col), **limits), "cutoffs")


def cutoff_report(counted: DataFrame, labels: DataFrame, cutoffs: DataFrame, id_col: str = "doc_id",
                  stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """What each stratum's cutoff does: one row for every stratum of ``counted``.

    ``texts`` and ``rejected`` cover all texts that pass the base rule;
    ``good``, ``good_rejected``, ``bad`` and ``bad_rejected`` the labelled ones
    among them. ``false_rejection_rate`` is null without good texts, ``cutoff``
    where none was certified and the stratum rejects nothing.
    """
    judged = counted.select(F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"), base_failed(
        F.col("counts")).alias("failed"), severity(F.col("counts")).alias("severity"))
    over = F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))
    every = judged.join(cutoffs, "stratum", "left").groupBy("stratum").agg(
        F.any_value("cutoff").alias("cutoff"), F.count_if(~F.col("failed")).alias("texts"),
        F.count_if(~F.col("failed") & over).alias("rejected"))
    good = F.col("good")
    known = labelled_severities(counted, labels, id_col, stratum_col, label_col).join(
        cutoffs, "stratum", "left").groupBy("stratum").agg(
        F.count_if(good).alias("good"), F.count_if(good & over).alias("good_rejected"),
        F.count_if(~good).alias("bad"), F.count_if(~good & over).alias("bad_rejected"))
    return every.join(known, "stratum", "left").na.fill(0, ["good", "good_rejected", "bad", "bad_rejected"]).withColumn(
        "false_rejection_rate", F.try_divide("good_rejected", "good"))


def add_cutoff(counted: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """``counted`` with the ``cutoff`` of each row's stratum, infinite where it has none."""
    known = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    return counted.join(known, F.coalesce(F.col(stratum_col), F.lit("")) == F.col("_stratum"), "left").withColumn(
        "cutoff", F.coalesce("_cutoff", F.lit(float("inf")))).drop("_stratum", "_cutoff")


def passes(counts: Column, cutoff: Column) -> Column:
    """True for texts to keep: the base rule holds and the severity is within the cutoff."""
    return _let(counts, lambda c: ~base_failed(c) & (severity(c) <= cutoff))
