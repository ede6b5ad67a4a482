"""Mixing documents to target shares of domains that are known only by prediction.

A classifier learned from a labelled table gives each document a
probability for every domain.  Document rates of at least zero are then fitted by
least squares, so that the expected tokens of each domain meet their target.
"""

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.documents import packed, row_id, unpacked
from ratingflow.session import new_run_dir

DOMAINS = ("good", "poor", "toxic")


@dataclass(frozen=True)
class MixRules:
    """shares: target share of each domain in the tokens of the mix.

    full_domain: the mix is as large as it can be with this domain's documents whole,
    and ``margin`` beyond, so that their fitted rates stay above one.
    training_rows: the classifier learns from at most so many labelled documents.
    """

    shares: dict[str, float] = field(default_factory=lambda: {"good": 0.97, "poor": 0.03, "toxic": 0.0})
    full_domain: str = "good"
    margin: float = 0.05
    training_rows: int = 20_000
    features: int = 1 << 14
    steps: int = 15


def domain() -> Column:
    """The number of a labelled row's domain in DOMAINS."""
    return F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 0.0).otherwise(1.0)


def _features(docs: DataFrame, rules: MixRules) -> DataFrame:
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    df = docs.select(row_id().alias("uid"), "doc_id", words.alias("words"))
    return HashingTF(numFeatures=rules.features, inputCol="words", outputCol="features", binary=True).transform(df)


def fit_domains(docs: DataFrame, labels: DataFrame, rules: MixRules = MixRules()) -> LogisticRegressionModel | None:
    """The domain classifier, or None where fewer than two domains are labelled.

    The sample is taken from the labels, before any text is read, and is bounded, so
    it is broadcast.
    """
    known = labels.where("doc_id is not null and (quality is not null or toxic = 1)").select("doc_id", domain().alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "label").limit(rules.training_rows)
    rows = _features(docs, rules).join(F.broadcast(known), "doc_id").select("features", "label").repartition(12).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(maxIter=40, regParam=0.002, family="multinomial").fit(rows)
    finally:
        rows.unpersist()


def posteriors(docs: DataFrame, model: LogisticRegressionModel | None, rules: MixRules = MixRules()) -> DataFrame:
    """``uid``, ``doc_id``, ``tokens`` (words) and an array ``p`` over DOMAINS for every row; all in the first domain without a model."""
    df = _features(docs, rules)
    if model is None:
        p = F.array(F.lit(1.0), *[F.lit(0.0)] * (len(DOMAINS) - 1))
    else:
        # Domains that no label names have no column in the model.
        df = model.transform(df)
        p = F.transform(F.sequence(F.lit(0), F.lit(len(DOMAINS) - 1)), lambda i: F.coalesce(F.get(F.col("p0"), i), F.lit(0.0)))
        df = df.withColumn("p0", vector_to_array("probability"))
    return df.select("uid", "doc_id", F.size("words").cast("long").alias("tokens"), p.alias("p"))


def fitted_rates(soft: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """``soft`` with a ``rate`` of at least zero for every document, and the same ``gaps`` in every row.

    ``gaps`` are what the fit leaves open: for each domain its expected tokens less their
    target, as a share of the domain's tokens.  Targets that no rates can meet keep a gap.

    Projected gradient descent on the squared gaps between the expected tokens
    of a domain and its target, each relative to the domain's tokens.  The gradient of a
    document depends on its probabilities and the gaps alone, so a step is one
    distributed sum, and the driver keeps a few numbers a step.
    """
    weights = [F.get("p", F.lit(k)) for k in range(len(DOMAINS))]

    def totals(rate: Column) -> list[float]:
        row = soft.agg(*[F.sum(rate * F.col("tokens") * w).alias(f"d{k}") for k, w in enumerate(weights)]).first()
        return [x or 0.0 for x in row]

    rate = F.lit(1.0)
    whole = totals(rate)
    full = DOMAINS.index(rules.full_domain)
    size = whole[full] * (1 + rules.margin) / rules.shares[rules.full_domain]
    now = whole

    def open_gaps() -> list[float]:
        return [(a - size * rules.shares[d]) / b if b else 0.0 for a, b, d in zip(now, whole, DOMAINS)]

    for _ in range(rules.steps):
        gaps = open_gaps()
        if max(map(abs, gaps)) < 1e-3:
            break
        rate = F.greatest(F.lit(0.0), rate - sum((w * g for w, g in zip(weights, gaps)), F.lit(0.0)))
        now = totals(rate)
    return soft.withColumn("rate", rate).withColumn("gaps", F.array(*map(F.lit, open_gaps())))


def mixed_rates(docs: DataFrame, labels: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """``uid``, ``doc_id``, ``tokens``, ``p``, ``rate`` and ``gaps`` of every row; a null or blank text has no tokens."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "mixing")
    posteriors(docs, fit_domains(docs, labels, rules), rules).write.parquet(path)
    return fitted_rates(spark.read.parquet(path), rules)


def mix(docs: DataFrame, labels: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The documents drawn at their rates, in the columns of the input: each once at most, at rates from one on for certain."""
    rates = mixed_rates(docs, labels, rules)
    draw = F.pmod(F.xxhash64("uid", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    return unpacked(packed(docs).join(rates.where(draw < F.col("rate")).select("uid").distinct(), "uid"), docs.columns)
