"""Allow or block web addresses: stated rules first, then a learned filter.

The filter is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table of addresses.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16

#: (verdict, rule): a rule is a host with all its subdomains and the beginning
#: of a path.  The longest rule that fits decides.
Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://`` or for a null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between two boundary marks."""
    framed = F.concat(F.lit("<"), text, F.lit(">"))
    per_size = [F.when(F.length(framed) >= n, F.transform(
        F.sequence(F.lit(1), F.length(framed) - n + 1), lambda i, n=n: F.concat(F.lit(mark), framed.substr(i, F.lit(n)))))
        for n in GRAM_SIZES]
    return F.concat(*(F.coalesce(g, F.array().cast("array<string>")) for g in per_size))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def train_filter(labelled: DataFrame) -> PipelineModel:
    """Fit on a table of url and blocked (0 or 1).

    A model fresh from training holds on to the session, which cannot be sent
    to tasks once the session has observed a query; a stored and reread model
    does not."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           F.col("blocked").cast("double").alias("label"))
    fitted = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.02, maxIter=60, standardization=False)]).fit(_with_grams(rows))
    folder = f"{checkpoint_dir(labelled.sparkSession)}/url-filter-{uuid.uuid4().hex[:12]}"
    fitted.save(folder)
    return PipelineModel.load(folder)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Verdict on every row's url.

    ``pages`` needs page_id and url.  Returns page_id, host, path, the rule
    that decided (null if none fits), the verdict (allow or block), and the
    filter's blocking probability.  A null url, or one without ``://``, has an
    empty host and path and is judged by the filter; repeated rows are judged
    each; an empty table gives no rows."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(""))
    for name, text in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(name))
    risk = vector_to_array("probability")[1]
    return (train_filter(labelled).transform(_with_grams(urls))
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(risk >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    risk.alias("block_probability")))
