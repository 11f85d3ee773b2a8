"""Document quality by co-training a text view and a metadata view.

One classifier sees only what the text is made of, the other only language, source and
length.  Both start from the labelled documents.  In each round each of them labels the
unlabelled documents it is surest of, and these join the other's training rows.  At the
end the two views are calibrated and combined on labelled documents that neither was
trained on, and the combination scores every document.

All documents take part: both views score every unlabelled one in each round, the bar for
a pseudo-label is set over all of them, and Spark ML fits the views on every row with a
label, given or pseudo.  Texts are read once; rounds work on stored features.

Null and empty texts have features of zero.  A language or source counts by the share of
good documents among its labelled ones; one without labels, null among them, by the share
overall.  Without labels of both kinds all documents get the score 0.5.  Repeated rows are
scored alike.  Further columns, whatever their names, are left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table
from tallyhire.sources.workspace import materialize, new_run_dir

ROUNDS = 5
#: Share of the documents still unlabelled that a view labels in a round, and how sure it must be.
SHARE_PER_ROUND = 0.1
CONFIDENCE = 0.9
KEEP = 0.5
#: A language or source counts as if it had so many more labelled documents of average quality.
PRIOR_DOCUMENTS = 10
TEXT, METADATA = "text_view", "metadata_view"

_LETTERLESS = str.maketrans("", "", "0123456789#*$%&|<>!?.,;:-_=+/\\\"'()[]{}@^~`")


def text_features(text: str | None) -> list[float]:
    """What a text is made of, as ratios that do not depend on its length or language."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    counts = Counter(words)
    twice = sum(a == b for a, b in zip(words, words[1:]))
    capitals = sum(w.isupper() and len(w) > 1 for w in counts)
    letterless = sum(k for w, k in counts.items() if not w.translate(_LETTERLESS))
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return [min(symbols / n, 3), min(text.count("!") / n, 2), twice / n, capitals / max(1, len(counts)), letterless / n,
            1 - len(set(lines)) / max(1, len(lines)), max(counts.values(), default=0) / n, min(len(text) / n, 30) / 10,
            float(n < 20), min(1.0, sum(map(text.count, ("http", "@", "="))) / n)]


def _text_view(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t) for t in texts], dtype=object)

    return features(text)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def document_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, both views' features, `quality` (null without a label) and `held`, labelled rows kept for the combination."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = docs.select("doc_id", "lang", "source", "n_chars", _text_view(F.col("text")).alias(TEXT)).join(known, "doc_id", "left")
    held = F.col("quality").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3)
    rows = materialize(rows.withColumn("held", held), new_run_dir(docs.sparkSession, "quality-features"))
    taught = rows.where("quality is not null and not held")
    overall = F.lit(taught.agg(F.coalesce((F.sum("quality") + 1) / (F.count("quality") + 2), F.lit(0.5))).first()[0])
    for column in ("lang", "source"):
        share = (F.sum("quality") + PRIOR_DOCUMENTS * overall) / (F.count("quality") + PRIOR_DOCUMENTS)
        shares = taught.where(F.col(column).isNotNull()).groupBy(column).agg(_log_odds(share).alias(f"{column}_odds"))
        # stored, so that its size decides how it is joined
        rows = rows.join(materialize(shares, new_run_dir(docs.sparkSession, "quality-shares")), column, "left")
    length = F.log1p(F.greatest(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)), F.lit(0.0)))
    odds = [F.coalesce(f"{column}_odds", _log_odds(overall)) for column in ("lang", "source")]
    return rows.select("doc_id", TEXT, F.array(*odds, length, length * length).alias(METADATA), "quality", "held")


def _fit(rows: DataFrame, features: Column, label: str) -> LogisticRegressionModel:
    data = rows.where(F.col(label).isNotNull()).select(array_to_vector(features).alias("features"), F.col(label).alias("label"))
    return LogisticRegression(regParam=1e-3, maxIter=30).fit(data)


def _logit(model: LogisticRegressionModel, features: Column) -> Column:
    """The model's log odds, within 30 either way."""
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    total = F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, x: a + x)
    return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))


def _share(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


@dataclass
class QualityModel:
    """Both views and their combination; without one, nothing could be learnt."""
    text: LogisticRegressionModel | None = None
    metadata: LogisticRegressionModel | None = None
    both: LogisticRegressionModel | None = None

    def views(self) -> Column:
        return F.array(_logit(self.text, F.col(TEXT)), _logit(self.metadata, F.col(METADATA)))

    def score(self) -> Column:
        """Probability of good quality, from the columns of `document_views`."""
        return F.lit(0.5) if self.both is None else _share(_logit(self.both, self.views()))


def _teach(rows: DataFrame) -> DataFrame:
    """One round: each view labels the free rows it is surest of for the other.

    `for_text` and `for_metadata` are the labels that the views learn from; a row is free as long as it has none.
    """
    shares = {"for_metadata": _share(_logit(_fit(rows, F.col(TEXT), "for_text"), F.col(TEXT))),
              "for_text": _share(_logit(_fit(rows, F.col(METADATA), "for_metadata"), F.col(METADATA)))}
    free = F.col("quality").isNull() & F.col("for_text").isNull() & F.col("for_metadata").isNull()
    # rounded down, so that the exact quantile keeps a bounded number of values
    sure = {pupil: F.floor(F.greatest(p, 1 - p) * 10_000) / 10_000 for pupil, p in shares.items()}
    bars = rows.where(free).agg(*[F.percentile(s, F.lit(1 - SHARE_PER_ROUND)).alias(pupil) for pupil, s in sure.items()]).first()
    picked = {pupil: free & (s >= max(CONFIDENCE, bars[pupil] or 0)) for pupil, s in sure.items()}
    label = lambda pupil: F.when(picked[pupil], (shares[pupil] > 0.5).cast("double")).otherwise(F.col(pupil))
    taught = rows.select("doc_id", TEXT, METADATA, "quality", "held", label("for_text").alias("for_text"), label("for_metadata").alias("for_metadata"))
    return materialize(taught, new_run_dir(rows.sparkSession, "quality-round"))


def co_train(views: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on what `document_views` returns, and combine them on the rows held back."""
    kinds = views.where("quality is not null").groupBy("held").agg(F.count_distinct("quality").alias("n")).where("n > 1").count()
    if kinds < 2:
        return QualityModel()
    own = F.when(~F.col("held"), F.col("quality"))
    rows = views.withColumns({"for_text": own, "for_metadata": own})
    for _ in range(rounds):
        rows = _teach(rows)
    model = QualityModel(_fit(rows, F.col(TEXT), "for_text"), _fit(rows, F.col(METADATA), "for_metadata"))
    model.both = _fit(rows.where("held"), model.views(), "quality")
    return model


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    views = document_views(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return views.select("doc_id", co_train(views).score().alias("score")).withColumn("kept", F.col("score") >= KEEP)
