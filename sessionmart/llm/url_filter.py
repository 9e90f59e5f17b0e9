"""Judges web addresses by rules and, where no rule fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained on a small table of labelled addresses.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the character n-grams, and places that they are hashed to.
NGRAMS = (3, 4, 5)
FEATURES = 1 << 16

#: (verdict, host, path): a rule fits its host and all subdomains, where the path starts with the rule's.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest) + 1), r"\A[^?#]*", 0)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit("")))


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between end marks, told apart by ``mark``."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - n + 1))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), whole.substr(i, F.lit(n))))

    return F.concat(*[of_length(n) for n in NGRAMS])


def _featured(urls: DataFrame) -> DataFrame:
    """Adds ``_host``, ``_path`` and their hashed n-grams to rows with ``url``."""
    host, path = host_and_path(F.col("url"))
    rows = urls.withColumn("_host", host).withColumn("_path", path)
    rows = rows.withColumn("_ngrams", F.concat(_ngrams(F.col("_host"), "h"), _ngrams(F.col("_path"), "p")))
    return HashingTF(numFeatures=FEATURES, inputCol="_ngrams", outputCol="_features", binary=True).transform(rows)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Verdict and text of the longest fitting rule, or null; of equally long ones, the first."""
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        result = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def judged_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages(page_id, url)``.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1), with both values; it is
    meant to be small.  ``score`` is the classifier's chance that the address
    is to be blocked; it decides where no rule fits.  A null address, or one
    without ``://``, has an empty host and path and is judged by those.
    """
    known = _featured(labelled.select("url", F.col("blocked").cast("double").alias("label")).where("label is not null"))
    model = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_chances", rawPredictionCol="_raw",
                               predictionCol="_guess", regParam=0.01, maxIter=50).fit(known)
    rows = _featured(pages.select("page_id", "url"))
    rows = rows.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    score = vector_to_array("_chances")[1]
    return model.transform(rows).select(
        "page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("score"))
