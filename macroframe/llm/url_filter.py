"""URL verdicts: host and path rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees are fitted on at most, about.
SAMPLE_ROWS = 20_000
FEATURES = ("url_length", "host_length", "path_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_urls", "suffix_blocked")
ALLOW, BLOCK = "allow", "block"
A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts like the rule's."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, A_TO_Z, A_TO_Z.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.char_length(text)

    def bits(character: Column) -> Column:
        share = (length - F.char_length(F.replace(text, character, F.lit("")))) / length
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(bits(c)))


def judge(pages: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides.  URLs that a rule fits are the labelled
    ones: trees fitted on a sample of them, chosen by a hash of the URL, judge
    the others by length, depth, digits, entropy, parameters, and how common
    and how often blocked other URLs with their host's last two labels are.
    If all labels are alike, so are the other verdicts; without any they are ``allow``.
    Null URLs and those without ``://`` have an empty host and path, which no
    rule fits.  Repeated rows each give a row.
    """
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    nothing = F.lit(None).cast("string")
    url = F.coalesce("url", F.lit(""))
    urls = (
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", F.coalesce(*(F.when(r.fits(host, path), str(r)) for r in longest_first), nothing))
        .withColumn("label", F.coalesce(*(F.when(F.col("rule") == str(r), r.verdict) for r in longest_first), nothing))
        .withColumn("suffix", F.substring_index("host", ".", -2))
    )
    blocked = (F.col("label") == BLOCK).cast("double")
    suffixes = urls.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_urls"),
        F.coalesce(F.sum(blocked), F.lit(0.0)).alias("n_blocked"),
        F.count("label").alias("n_labelled"),
    )
    others_blocked = F.col("n_blocked") - F.coalesce(blocked, F.lit(0.0))
    others_labelled = F.col("n_labelled") - F.col("label").isNotNull().cast("int")
    described = (
        urls.join(suffixes, "suffix")
        .withColumn("suffix_blocked", (others_blocked + 1) / (others_labelled + 2))
        .withColumn("url_length", F.char_length(url))
        .withColumn("host_length", F.char_length("host"))
        .withColumn("path_length", F.char_length("path"))
        .withColumn("depth", F.char_length("path") - F.char_length(F.replace("path", F.lit("/"), F.lit(""))))
        .withColumn("digit_ratio", F.char_length(F.regexp_replace(url, r"[^0-9]", "")) / F.greatest(F.char_length(url), F.lit(1)))
        .withColumn("entropy", F.when(url == "", 0.0).otherwise(entropy(url)))
        .withColumn("parameters", F.char_length(url) - F.char_length(F.translate(url, "=", "")))
    )
    labels = urls.agg(F.count("label").alias("n"), F.coalesce(F.sum(blocked), F.lit(0.0)).alias("blocked")).first()
    columns = ["page_id", "url", "host", "path", "rule"]
    if labels.blocked in (0, labels.n):
        verdict = BLOCK if labels.blocked else ALLOW
        return urls.select(*columns, F.coalesce("label", F.lit(verdict)).alias("verdict"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)
    chance = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) / (1 << 20)
    sample = vectors.where(F.col("label").isNotNull() & (chance < sample_rows / labels.n))
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxDepth=4, maxIter=10, seed=1)
    model = trees.fit(sample.select("features", blocked.alias("blocked")))
    guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return model.transform(vectors).select(*columns, F.coalesce("label", guess).alias("verdict"))
