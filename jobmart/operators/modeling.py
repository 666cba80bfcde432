"""Learned and summarised views: seniority from text, role families, forecasts, insights.

All models are fitted with Spark ML or plain aggregates over the listing
grain, so training data never has to fit on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.text import TITLE_JUNIOR_WORDS, TITLE_SENIOR_WORDS, lower_text, strip_ws

# Title markers of an explicit middle level (the title rule maps every other
# title without a seniority word to 'mid', so those cannot serve as labels).
MID_LEVEL_MARKERS = ("mid-level", "mid level", "midlevel", "intermediate")

HELD_OUT_SHARE = 0.2


# ----------------------------------------------------- seniority from text
def labelled_descriptions(descriptions: DataFrame) -> DataFrame:
    """descriptions(job_id, title, text) with ``label`` where the title states a level."""
    t = lower_text("title")

    def any_of(words):
        cond = None
        for w in words:
            c = F.contains(t, F.lit(w))
            cond = c if cond is None else cond | c
        return cond

    label = (
        F.when(any_of(TITLE_SENIOR_WORDS), F.lit("senior"))
        .when(any_of(TITLE_JUNIOR_WORDS), F.lit("junior"))
        .when(any_of(MID_LEVEL_MARKERS), F.lit("mid"))
    )
    return descriptions.withColumn("label_text", label)


def seniority_pipeline() -> Pipeline:
    """Tokens -> hashed term frequencies -> IDF -> multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ])


def _held_out(df: DataFrame, share: float = HELD_OUT_SHARE):
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(1000)) < int(share * 1000)
    return df.filter(~bucket), df.filter(bucket)


def train_seniority_model(labelled: DataFrame):
    """(model, held_out_accuracy) trained on postings whose title states a level."""
    known = labelled.filter(F.col("label_text").isNotNull() & F.col("text").isNotNull())
    train, test = _held_out(known)
    model = seniority_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, acc


def predict_seniority(model, labelled: DataFrame) -> DataFrame:
    """Predicted level for postings whose title states none."""
    unknown = labelled.filter(F.col("label_text").isNull() & F.col("text").isNotNull())
    indexer, features_and_classifier = model.stages[0], PipelineModel(model.stages[1:])
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=indexer.labels)
    scored = to_text.transform(features_and_classifier.transform(unknown))
    return scored.select(
        "job_id", "title", "predicted_level",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


# ------------------------------------------------------------ role families
# Gender and work-mode suffixes and level words removed before grouping titles;
# German and English forms of the same level or role prefix are listed together.
TITLE_NOISE = (
    r"\((?:m|w|f|d|x|all genders?|alle geschlechter)(?:\s*/\s*(?:m|w|f|d|x))*\)",
    r"[-–—]\s*(?:100\s*%\s*)?remote\b",
    r"\bteam\s+\p{L}+$",
)
LEVEL_WORDS = (
    "senior", "sr.", "sr", "junior", "jr.", "jr", "lead", "principal", "staff", "head of", "mid-level",
    "mid level", "werkstudent", "praktikant", "ausbildung zum", "ausbildung zur", "teamleiter", "leitender",
    "junior/senior",
)
# German role words mapped to the English family name.
ROLE_TRANSLATIONS = (
    ("entwickler", "developer"), ("berater", "consultant"), ("einkäufer", "buyer"),
    ("erzieher", "educator"), ("fachinformatiker anwendungsentwicklung", "developer"),
    ("steuerfachangestellter", "tax clerk"), ("rechtsanwalt", "lawyer"), ("mechatroniker", "mechatronics technician"),
    ("elektroniker", "electronics technician"), ("koch", "cook"),
)


def title_family(title) -> F.Column:
    """A title reduced to its role: lower case, suffixes and level words removed,
    German role words translated, spaces collapsed."""
    t = lower_text(title)
    for pattern in TITLE_NOISE:
        t = F.regexp_replace(t, pattern, " ")
    for word in sorted(LEVEL_WORDS, key=len, reverse=True):
        t = F.regexp_replace(t, r"(?<![\p{L}])" + word.replace(".", r"\.").replace("/", r"\/") + r"(?![\p{L}])", " ")
    for de, en in ROLE_TRANSLATIONS:
        t = F.regexp_replace(t, r"\b" + de + r"\b", en)
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    return strip_ws(F.regexp_replace(t, r"\s+", " "))


def title_role_families(listing_titles: DataFrame, dim_titles: DataFrame) -> DataFrame:
    """One row per distinct title (listed or stored): its family and listing counts."""
    listed = listing_titles.filter(F.col("title").isNotNull()).groupBy(F.col("title").alias("job_title")).agg(
        F.countDistinct("job_id").alias("n_postings")
    )
    stored = dim_titles.select("job_title").filter(F.col("job_title").isNotNull()).distinct()
    titles = listed.join(stored, "job_title", "full").select(
        "job_title", F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings")
    )
    fam = titles.withColumn("role_family", title_family("job_title"))
    sizes = fam.groupBy("role_family").agg(
        F.count(F.lit(1)).alias("family_titles"), F.sum("n_postings").cast("long").alias("family_postings")
    )
    return fam.join(sizes, "role_family").select(
        "job_title", "role_family", "n_postings", "family_titles", "family_postings"
    )


# ---------------------------------------------------------------- forecast
FORECAST_DAYS = 14
HISTORY_WEEKS = 4


def daily_new_postings(listings: DataFrame) -> DataFrame:
    """(city, day, n_new): postings first listed in the city on that run date."""
    first = listings.groupBy("city", "job_id").agg(F.min("run_date").alias("day"))
    return first.groupBy("city", "day").agg(F.count(F.lit(1)).alias("n_new"))


def forecast_new_postings(daily: DataFrame, last_day: dt.date, days: int = FORECAST_DAYS,
                          weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Seasonal-naive forecast: per city and weekday, the mean daily new postings
    of the last ``weeks`` weeks before ``last_day`` (inclusive), for the next ``days``."""
    start = last_day - dt.timedelta(days=7 * weeks - 1)
    recent = daily.filter(F.col("day").between(F.lit(start), F.lit(last_day)))
    profile = recent.groupBy("city", F.dayofweek("day").alias("dow")).agg(
        (F.sum("n_new") / F.lit(weeks)).alias("predicted")
    )
    cities = daily.select("city").distinct()
    horizon = cities.select(
        "city",
        F.explode(F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=days)))).alias("day"),
    )
    return horizon.join(profile, (horizon["city"].eqNullSafe(profile["city"])) & (F.dayofweek(horizon["day"]) == profile["dow"]), "left").select(
        horizon["city"], horizon["day"].alias("forecast_date"),
        F.coalesce(profile["predicted"], F.lit(0.0)).alias("predicted_new_postings"),
    )


def backtest_mae(daily: DataFrame, last_day: dt.date, days: int = FORECAST_DAYS) -> tuple[float, float]:
    """(model MAE, zero-forecast MAE) when the last ``days`` days are held out."""
    cut = last_day - dt.timedelta(days=days)
    pred = forecast_new_postings(daily.filter(F.col("day") <= F.lit(cut)), cut, days)
    actual = daily.filter(F.col("day") > F.lit(cut)).select(
        "city", F.col("day").alias("forecast_date"), "n_new"
    )
    both = pred.join(actual, [pred["city"].eqNullSafe(actual["city"]), pred["forecast_date"] == actual["forecast_date"]], "full")
    err = both.select(
        F.abs(F.coalesce("predicted_new_postings", F.lit(0.0)) - F.coalesce("n_new", F.lit(0))).alias("e"),
        F.coalesce("n_new", F.lit(0)).cast("double").alias("z"),
    ).agg(F.avg("e"), F.avg("z")).first()
    return float(err[0] or 0.0), float(err[1] or 0.0)


# ---------------------------------------------------------------- insights
TOP_MOVERS = 5


def weekly_trend_insights(listings: DataFrame, top: int = TOP_MOVERS) -> DataFrame:
    """Per week, the ``top`` biggest movers by role family, city and seniority,
    each with a one-sentence written insight."""
    week = F.date_trunc("week", "run_date").cast("date").alias("week")
    dims = F.array(
        F.struct(F.lit("role").alias("dimension"), title_family("title").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("value")),
        F.struct(F.lit("seniority").alias("dimension"), F.col("seniority_level").alias("value")),
    )
    exploded = listings.select("job_id", week, F.explode(dims).alias("d")).select(
        "job_id", "week", "d.dimension", "d.value"
    ).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    weekly = exploded.groupBy("week", "dimension", "value").agg(F.countDistinct("job_id").alias("n_postings"))
    prev = weekly.select(F.date_add("week", 7).alias("week"), "dimension", "value",
                         F.col("n_postings").alias("prev_postings"))
    # Values without postings in a week count as zero, unless the whole week has no data.
    prev = prev.join(weekly.select("week").distinct(), "week", "left_semi")
    joined = weekly.join(prev, ["week", "dimension", "value"], "full").withColumns({
        c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_postings", "prev_postings")
    }).withColumn("change", F.col("n_postings") - F.col("prev_postings"))
    w = Window.partitionBy("week", "dimension").orderBy(F.abs("change").desc(), F.col("value"))
    movers = joined.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= top).drop("_rn")
    pct = F.when(F.col("prev_postings") > 0,
                 F.format_number(F.abs(F.col("change")) * 100.0 / F.col("prev_postings"), 0))
    direction = F.when(F.col("change") > 0, F.lit("up")).when(F.col("change") < 0, F.lit("down")).otherwise(F.lit("flat"))
    text = F.when(
        F.col("prev_postings") == 0,
        F.format_string("%s %s: %d new postings in the week of %s, none the week before.",
                        F.initcap("dimension"), F.col("value"), F.col("n_postings"), F.col("week").cast("string")),
    ).otherwise(
        F.format_string("%s %s: %d postings in the week of %s, %s %s%% from %d the week before.",
                        F.initcap("dimension"), F.col("value"), F.col("n_postings"), F.col("week").cast("string"),
                        direction, pct, F.col("prev_postings"))
    )
    return movers.select("week", "dimension", "value", "n_postings", "prev_postings", "change", text.alias("insight"))
