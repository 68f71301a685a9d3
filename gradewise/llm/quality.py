"""Quality rules: counts that a readable text keeps to, and a log-likelihood ratio.

The ratio compares two multinomials over hashed word n-grams: one of documents
that people have marked as good, one of the whole corpus. A text of the trusted
kind scores above the corpus, junk below, and the mean over its n-grams makes
texts of any length comparable (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023, use the same features).

Everything here is built-in column expressions: one pass counts n-grams, one
pass judges every document where it lies.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 10_000
MAX_TRUSTED = 20_000
PRIOR = 20
THRESHOLD = -0.05


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more.

    Each window becomes one number: the top bits of its hash, then its place, in
    as many bits as the text needs. In sorted order equal windows are neighbours
    that differ in their places only. (A text of 500 words leaves 54 bits to the hash.)
    """
    def count(words: Column, places: Column) -> Column:
        def packed(word: Column, i: Column) -> Column:
            hashed = F.xxhash64(word, *[F.get(words, i + k) for k in range(1, window)])
            return hashed.bitwiseAND(F.lit((1 << 63) - 1) - places).bitwiseOR(i)

        def covered(ordered: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return x.bitwiseXOR(F.get(ordered, i)) <= places
            twice = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
            return F.size(F.array_distinct(F.flatten(F.transform(
                twice, lambda x: F.array(*[x.bitwiseAND(places) + k for k in range(window)])))))

        return let(F.sort_array(F.transform(words, packed)), covered)

    return let(words, lambda w: let(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(w)))) - 1,
        lambda places: count(w, places)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def fit_ratio(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
              max_trusted: int = MAX_TRUSTED) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket: trusted documents to all of ``docs``.

    ``trusted`` holds the doc_ids of good documents, of which at most ``max_trusted``
    are used (chosen by hash), so the broadcast is bounded. N-grams are counted over
    all documents. ``PRIOR`` n-grams of the corpus's own mixture are added to each bucket,
    so that rare ones say little. Without trusted documents all ratios are 0.
    """
    good = (trusted.select("doc_id").where("doc_id is not null").distinct()
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
                   .withColumn("good", F.lit(1)))
    words = F.col("words")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))
    grams = F.array(bucket(buckets, F.col("pair.word")),
                    bucket(buckets, F.col("pair.word"), F.col("pair.next")))
    counts = (docs.select("doc_id", words_of(F.col("text")).alias("words"))
                  .join(F.broadcast(good), "doc_id", "left")
                  .select("good", F.explode(pairs).alias("pair"))
                  .select("good", F.explode(grams).alias("b"))
                  .groupBy("b").agg(F.count("*").alias("all"), F.count("good").alias("good"))
                  .collect())  # one row for each bucket
    share = sum(r["good"] for r in counts) / max(1, sum(r["all"] for r in counts))
    ratio = [0.0] * buckets
    for r in counts if share else []:
        ratio[r["b"]] = round(math.log((r["good"] / share + PRIOR) / (r["all"] + PRIOR)), 6)
    return ratio


def ratio_score(words: Column, ratio: list[float]) -> Column:
    """Mean log-likelihood ratio over the words and word pairs of a text; 0 without words."""
    table = F.split(F.lit(",".join(map(str, ratio))), ",").cast("array<double>")

    def score(words: Column, table: Column) -> Column:
        grams = F.transform(words, lambda x, i: F.get(table, bucket(len(ratio), x))
                            + F.get(table, bucket(len(ratio), x, F.get(words, i + 1))))
        return F.aggregate(grams, F.lit(0.0), lambda total, x: total + x)

    total = let(words, lambda w: let(table, lambda t: score(w, t)))
    return F.coalesce(F.try_divide(total, F.size(words) * 2), F.lit(0.0))


def judge(docs: DataFrame, ratio: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one struct ``quality``: the counts, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with under 50 words, or with over half of its words in
    repeated three-word windows. NULL and empty texts have no words and fail. Equal
    texts get equal verdicts, whatever their other columns hold. A column named
    ``quality`` is replaced.
    """
    text = F.col("text")
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
        repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        repeated_words(w).cast("bigint").alias("n_repeat_words"),
        ratio_score(w, ratio).alias("score")))

    def verdict(quality: Column) -> Column:
        failed = ((quality["n_words"] < 50)
                  | (100 * quality["n_repeat_words"] > 50 * quality["n_words"]))
        return (quality.withField("base_failed", failed)
                       .withField("kept", ~failed & (quality["score"] >= threshold)))

    return docs.withColumn("quality", let(counts, verdict))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that people marked as well written."""
    return labels.where("quality = 1").select("doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``. An empty table stays empty."""
    ratio = fit_ratio(docs, trusted_ids(labels))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge(docs.select(row, "text"), ratio, threshold)
    return judged.where("quality.kept").select("row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    ratio = fit_ratio(docs, trusted_ids(read_table(spark, data_dir, "labels")))
    return judge(docs.select("doc_id", "text"), ratio).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "score")])
