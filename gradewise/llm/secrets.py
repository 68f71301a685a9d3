"""Secrets in documents, with false positives removed by a random forest.

One pattern finds every long run of letters and digits, another every value that
follows a secret's name and = or :, whatever its length and characters. Most are
harmless: order numbers, slugs, "password: required". A forest trained on labelled
findings tells them apart by the run or value itself (length, changes between kinds of
characters, share covered by dictionary words), the path of the document, and the words
next to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
NEAR = 40               # characters kept on either side of a run
DICTIONARY = 300        # most frequent short words of the corpus
MAX_LABELLED = 50_000

# Words before a value that say what it is for.
NAMES_SECRET = r"(?i)(password|passwd|pwd|secret|token|credential|private|auth|api.?key|access.?key)"
LABEL = NAMES_SECRET + r"[\w.-]{0,40}[\"'`\])]{0,2}[ \t]{0,20}(?:=>|:=|={1,3}|:)[ \t]{0,20}"
# A value is what its quotes hold, or else ends at white space or before the next name. One
# that starts with a secret's name and = or : is left to that name.
LABELLED = (LABEL + r"(?![{\[(]*[\"'`]?[\w.-]{0,40}?" + LABEL + r")"
            r"(?:\"[^\r\n]+?(?=(?<!\\)\")|'[^\r\n]+?(?=(?<!\\)')|[\"'`]?[^\s\"'`]\S*?"
            r"(?=[\"'`,;)\]}]*(?:\s|\z)|[;,&][\"']?[\w.-]+[\"']?[=:]))")
# Parts of paths that hold samples instead of real settings.
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
FEATURES = ["length", "transitions", "digits", "capitals", "signs", "covered", "sample_path",
            "named", "assigned", "quoted"]


def frequent_words(docs: DataFrame, count: int = DICTIONARY) -> list[str]:
    """The most frequent words of three to five small letters, over all of ``docs``."""
    words = docs.select(F.explode(F.split("text", r"[^\p{L}\p{N}]+")).alias("word"))
    return [r["word"] for r in words.where(F.col("word").rlike("^[a-z]{3,5}$"))
            .groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def _found(pattern: str, label: str) -> Column:
    """What matches ``pattern`` in a text: structs of before, candidate and after.

    A match starts with ``label``, which counts as text before the candidate. The text
    between the matches comes from splitting at them, so long documents with many matches
    take time in proportion to their length.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("between"), matches.alias("match"))
    parts = F.transform(parts, lambda x: F.struct(
        F.concat(x["between"], F.coalesce(F.regexp_extract(x["match"], label, 0), F.lit("")))
         .alias("gap"),
        F.regexp_replace(x["match"], label, "").alias("candidate")))
    rest = F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda x: x["gap"])
    zipped = F.arrays_zip(parts.alias("part"), rest.alias("next"))
    return F.filter(F.transform(zipped, lambda x: F.struct(
        F.right(x["part"]["gap"], F.lit(NEAR)).alias("before"),
        x["part"]["candidate"].alias("candidate"),
        F.left(x["next"], F.lit(NEAR)).alias("after"))), lambda x: x["candidate"].isNotNull())


def find_runs(docs: DataFrame, path: str) -> DataFrame:
    """Every candidate in ``docs``: doc_id, number in its document, path, before, candidate, after.

    Long runs come first, then the values after a secret's name that are no such run.
    """
    return (docs.select("doc_id", F.col(path).cast("string").alias("path"), "text")
                .where(F.col("text").rlike(RUN) | F.col("text").rlike(LABELLED))
                .select("doc_id", "path", _found(RUN, r"\A").alias("runs"),
                        _found(LABELLED, r"\A" + LABEL + "[\"'`]?").alias("values"))
                .select("doc_id", "path", F.posexplode(F.concat("runs", F.filter(
                    "values", lambda v: ~F.exists("runs", lambda r: r["candidate"] == v["candidate"])))))
                .select("doc_id", F.col("pos").alias("finding"), "path", "col.before",
                        "col.candidate", "col.after"))


def with_features(runs: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    run, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    size = F.length(run)

    def share(pattern: str) -> Column:
        return F.regexp_count(run, F.lit(pattern)) / size

    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"(?!)"
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return runs.withColumns({
        "length": size.cast("double"),
        "transitions": share(changes),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "signs": share("[^A-Za-z0-9]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(run), words, "")) / size,
        "sample_path": F.coalesce("path", F.lit("")).rlike(SAMPLE_PATH).cast("double"),
        "named": (before.rlike(NAMES_SECRET + r"\W{0,5}$")
                  | before.rlike(LABEL + "[\"'`]?$")).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": before.rlike(r"[\"']$").cast("double")})


def fit_forest(findings: DataFrame, dictionary: Sequence[str], max_labelled: int = MAX_LABELLED
               ) -> PipelineModel:
    """Fit on ``findings`` (path, before, candidate, after, secret 0/1), at most
    ``max_labelled`` rows, chosen by hash."""
    rows = (findings.where("candidate is not null and secret is not null")
                    .orderBy(F.xxhash64("candidate"), "candidate", "before").limit(max_labelled))
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=50, maxDepth=8, seed=7)]).fit(
            with_features(rows.withColumn("secret", F.col("secret").cast("double")), dictionary))


def scan_secrets(docs: DataFrame, findings: DataFrame, path: str = "path") -> DataFrame:
    """The secrets in ``docs``: doc_id, finding, before, candidate and after.

    ``finding`` counts the candidates of a document from 0. NULL and empty texts hold none. A
    NULL path is no sample's path. Repeated rows are each reported. Other columns are not
    read. An empty table gives no rows.
    """
    dictionary = frequent_words(docs)
    model = fit_forest(findings, dictionary)
    return (model.transform(with_features(find_runs(docs, path), dictionary))
                 .where("prediction = 1")
                 .select("doc_id", "finding", "before", "candidate", "after"))
