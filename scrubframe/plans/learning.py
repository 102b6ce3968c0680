"""Learning jobs: fill what the cleaning rules cannot, and forecast revenue.

All models are fitted with Spark aggregations (counts, sums, quantile sketches) and applied with
joins, so training and scoring are distributed like any other job:

- `predict_missing_item`: which menu item a transaction without an item was, from its unit price
  and store (count model with shrinkage towards the price-level frequencies).
- `predict_salary_range`: salary bands for postings whose salary text cannot be parsed, from group
  medians of role and level with shrunk adjustments for state, size, sector and revenue; the
  adjustments are kept only if they help on a validation split.
- `classify_role_from_description`: naive Bayes on which words a description holds, trained on
  postings the title rules classify.
- `forecast_store_revenue`: per-store linear trend times a chain-wide month-of-year index.

Rows set aside to measure quality (ids ending in 0) never enter training.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.config import MENU, ROLE_LABELS, SALES_SENTINELS, SalesConfig
from scrubframe.functions import fold, is_token, read_iso_date
from scrubframe.operators.cleaning import impute_sales
from scrubframe.operators.metrics import month_index
from scrubframe.plans.postings import parse_postings
from scrubframe.plans.sales_analytics import clean_keyed_rows, latest_transaction_versions
from scrubframe.session import checkpoint_dir
from scrubframe.sources import read_cafe_transactions, read_job_postings

# --- missing café items -------------------------------------------------------------------------

# Weight of the price-level item frequencies against a store's own counts.
ITEM_PRIOR_WEIGHT = 50.0


def _menu_table(spark: SparkSession) -> DataFrame:
    """The eight menu items with their prices (a fixed, eight-row table)."""
    return spark.createDataFrame([(name, float(price)) for name, price in MENU], "menu_item string, menu_price double")


def held_out_item(transaction_id: Column) -> Column:
    return transaction_id.endswith("0")


def item_rows(latest: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Latest rows whose item is a menu item, the `label`, or missing: (transaction_id, store_id, item_price, label)."""
    menu = F.create_map(*[x for name, _ in cfg.menu for x in (F.lit(name.lower()), F.lit(name))])
    cleaned = impute_sales(latest, cfg).withColumn("label", F.element_at(menu, fold("item")))
    missing = F.col("item").isNull() | F.coalesce(is_token("item", SALES_SENTINELS), F.lit(False))
    return cleaned.filter(F.col("label").isNotNull() | missing).select(
        "transaction_id", "store_id", "item_price", "label", F.col("new_transaction_date").alias("_sales_date")
    )


def item_training_rows(latest: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return item_rows(latest, cfg).filter(F.col("label").isNotNull())


# Context features an item model may use next to the price; "none" uses the price alone.
ITEM_CONTEXTS = ("none", "store_id", "weekday", "month_of_year")
# A context must beat the price-only model on validation rows by this much accuracy to be used.
ITEM_MIN_GAIN = 0.005


def item_context(name: str) -> Column:
    if name == "none":
        return F.lit(0).cast("long")
    if name == "store_id":
        return F.col("store_id").cast("long")
    day = read_iso_date("_sales_date")
    if name == "weekday":
        return F.coalesce(F.weekday(day), F.lit(-1)).cast("long")
    return F.coalesce(F.month(day), F.lit(-1)).cast("long")


def fit_item_model(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(context counts, price counts): label frequencies per (price, context) and per price."""
    by_context = train.groupBy("item_price", "context", "label").agg(F.count(F.lit(1)).alias("n_context_item"))
    by_price = train.groupBy("item_price", "label").agg(F.count(F.lit(1)).alias("n_price_item"))
    return by_context, by_price


def predict_items(rows: DataFrame, model: tuple[DataFrame, DataFrame], spark: SparkSession, keep: str = "transaction_id") -> DataFrame:
    """(`keep`, predicted_item, confidence) for rows with `item_price` and `context`; `keep` is a column of theirs.

    Candidates are the menu items at the row's price; off-menu prices take the items of the
    nearest menu price. Each candidate is scored by its count in the row's context and price,
    shrunk towards its share at that price over all contexts. The answer depends on nearest
    prices and context only, so it is worked out once for each such pair.
    """
    by_context, by_price = model
    prices = F.array(*[F.lit(float(p)) for p in sorted({p for _, p in MENU})])
    p = F.col("item_price")
    gap = F.array_min(F.transform(prices, lambda m: F.abs(p - m)))
    asked = rows.select(keep, "context", F.filter(prices, lambda m: F.abs(p - m) == gap).alias("nearest"))
    candidates = (
        asked.select("nearest", "context").distinct()
        .select("nearest", "context", F.explode("nearest").alias("item_price"))
        .join(_menu_table(spark).toDF("label", "item_price"), "item_price")
    )
    price_totals = by_price.groupBy("item_price").agg(F.sum("n_price_item").alias("n_price"))
    context_totals = by_context.groupBy("item_price", "context").agg(F.sum("n_context_item").alias("n_context"))
    prior = F.coalesce(F.col("n_price_item") / F.col("n_price"), F.lit(0.0)) + F.lit(1e-6)
    scored = (
        candidates.join(by_context, ["item_price", "context", "label"], "left")
        .join(by_price, ["item_price", "label"], "left")
        .join(price_totals, "item_price", "left")
        .join(context_totals, ["item_price", "context"], "left")
        .withColumn(
            "_score",
            (F.coalesce(F.col("n_context_item"), F.lit(0)) + F.lit(ITEM_PRIOR_WEIGHT) * prior)
            / (F.coalesce(F.col("n_context"), F.lit(0)) + F.lit(ITEM_PRIOR_WEIGHT)),
        )
    )
    answers = scored.groupBy(F.col("nearest").alias("_nearest"), F.col("context").alias("_context")).agg(
        F.max(F.struct("_score", F.col("label"))).alias("_best"), F.sum("_score").alias("_total")
    )
    # One row for each store, weekday or month and each of the few sets of nearest prices.
    same = (F.col("nearest") == F.col("_nearest")) & F.col("context").eqNullSafe(F.col("_context"))
    return asked.join(F.broadcast(answers), same).select(
        keep,
        F.col("_best.label").alias("predicted_item"),
        F.least(F.lit(1.0), F.col("_best._score") / F.col("_total")).alias("confidence"),
    )


def item_accuracy(rows: DataFrame, train: DataFrame, spark: SparkSession) -> float:
    pred = predict_items(rows, fit_item_model(train), spark, keep="label")
    return pred.agg(F.avg((F.col("predicted_item") == F.col("label")).cast("double"))).first()[0] or 0.0


def choose_item_context(train: DataFrame, spark: SparkSession) -> str:
    """Pick the context feature on a validation split of the training rows (price alone unless a
    context clearly helps)."""
    split = F.pmod(F.xxhash64("transaction_id"), F.lit(5)) == 0
    scored = None
    for name in ITEM_CONTEXTS:
        rows = train.withColumn("context", item_context(name))
        valid = rows.filter(split)
        pred = predict_items(valid, fit_item_model(rows.filter(~split)), spark, keep="label")
        hits = pred.select(F.lit(name).alias("name"), (F.col("predicted_item") == F.col("label")).cast("double").alias("hit"))
        scored = hits if scored is None else scored.unionByName(hits)
    accuracy = {r.name: r.acc for r in scored.groupBy("name").agg(F.avg("hit").alias("acc")).collect()}
    best = "none"
    for name in ITEM_CONTEXTS[1:]:
        if accuracy.get(name, 0.0) > accuracy.get(best, 0.0) + ITEM_MIN_GAIN:
            best = name
    return best


def predict_missing_item(spark: SparkSession, data_dir: str, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    latest = latest_transaction_versions(read_cafe_transactions(spark, data_dir))
    # Model selection scans the training rows several times; the rows to predict come from the same pass.
    checkpoint_dir(spark)
    rows = item_rows(latest, cfg).checkpoint()
    train = rows.filter(F.col("label").isNotNull() & ~held_out_item(F.col("transaction_id")))
    context = choose_item_context(train, spark)
    model = fit_item_model(train.withColumn("context", item_context(context)))
    missing = rows.filter(F.col("label").isNull())
    return predict_items(missing.withColumn("context", item_context(context)), model, spark)


# --- salary ranges ------------------------------------------------------------------------------

SALARY_FEATURES = ("location_state", "company_size", "sector", "revenue_usd")
# Pseudo-count pulling a small group's median towards its parent group.
SALARY_SHRINK = 10.0


def salary_feature_rows(raw: DataFrame) -> DataFrame:
    """Per posting: parsed salary bounds and the cleaned features used to predict them."""
    parsed = parse_postings(raw)
    return parsed.select(
        "posting_id",
        "min_salary",
        "max_salary",
        F.coalesce("job_role", F.lit("N/A")).alias("job_role"),
        "job_level",
        *[F.coalesce(c, F.lit("N/A")).alias(c) for c in SALARY_FEATURES],
    )


def _medians(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    q = F.percentile_approx
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        q("min_salary", 0.5, 10000).alias(f"{prefix}_lo"),
        q("max_salary", 0.5, 10000).alias(f"{prefix}_hi"),
    )


def fit_salary_model(train: DataFrame) -> dict:
    """Medians per (role, level), per role and overall, plus median residuals per other feature."""
    model = {
        # One row of overall medians, kept as driver-side constants.
        "global": _medians(train, [], "g").first().asDict(),
        "role": _medians(train, ["job_role"], "r"),
        "role_level": _medians(train, ["job_role", "job_level"], "rl"),
    }
    base = apply_salary_base(train, model)
    for f in SALARY_FEATURES:
        model[f] = base.groupBy(f).agg(
            F.count(F.lit(1)).alias(f"{f}_n"),
            F.percentile_approx(F.col("max_salary") - F.col("_hi"), 0.5, 10000).alias(f"{f}_dhi"),
            F.percentile_approx(F.col("min_salary") - F.col("_lo"), 0.5, 10000).alias(f"{f}_dlo"),
        )
    return model


def _shrunk(value: Column, n: Column, parent: Column) -> Column:
    n = F.coalesce(n, F.lit(0)).cast("double")
    return (F.coalesce(value, parent) * n + parent * F.lit(SALARY_SHRINK)) / (n + F.lit(SALARY_SHRINK))


def apply_salary_base(rows: DataFrame, model: dict) -> DataFrame:
    overall = model["global"]
    with_groups = (
        rows.withColumns({c: F.lit(overall[c]) for c in ("g_n", "g_lo", "g_hi")})
        .join(model["role"], "job_role", "left")
        .join(model["role_level"], ["job_role", "job_level"], "left")
    )
    role_lo = _shrunk(F.col("r_lo"), F.col("r_n"), F.col("g_lo"))
    role_hi = _shrunk(F.col("r_hi"), F.col("r_n"), F.col("g_hi"))
    return with_groups.withColumn("_lo", _shrunk(F.col("rl_lo"), F.col("rl_n"), role_lo)).withColumn(
        "_hi", _shrunk(F.col("rl_hi"), F.col("rl_n"), role_hi)
    ).drop("g_n", "g_lo", "g_hi", "r_n", "r_lo", "r_hi", "rl_n", "rl_lo", "rl_hi")


def apply_salary_model(rows: DataFrame, model: dict, adjust: bool = True) -> DataFrame:
    out = apply_salary_base(rows, model)
    lo, hi = F.col("_lo"), F.col("_hi")
    if adjust:
        for f in SALARY_FEATURES:
            out = out.join(model[f], f, "left")
            w = F.coalesce(F.col(f"{f}_n"), F.lit(0)).cast("double")
            share = w / (w + F.lit(SALARY_SHRINK)) / F.lit(len(SALARY_FEATURES))
            lo = lo + F.coalesce(F.col(f"{f}_dlo"), F.lit(0.0)) * share
            hi = hi + F.coalesce(F.col(f"{f}_dhi"), F.lit(0.0)) * share
    hi = F.greatest(hi, F.lit(1.0))
    lo = F.least(F.greatest(lo, F.lit(1.0)), hi)
    return out.select("posting_id", lo.alias("predicted_min"), hi.alias("predicted_max"))


def _mae(pred: DataFrame, truth: DataFrame) -> float:
    joined = pred.join(truth.select("posting_id", "max_salary"), "posting_id")
    return joined.agg(F.avg(F.abs(F.col("predicted_max") - F.col("max_salary")))).first()[0] or 0.0


# A richer salary model must lower the cross-validated error by this fraction to replace group means.
SALARY_MIN_GAIN = 0.05
SALARY_FOLDS = 5


def group_mean_model(train: DataFrame) -> DataFrame:
    return train.groupBy("job_role", "job_level").agg(F.avg("min_salary").alias("m_lo"), F.avg("max_salary").alias("m_hi"))


def apply_group_means(rows: DataFrame, means: DataFrame, train: DataFrame) -> DataFrame:
    overall = train.agg(F.avg("min_salary").alias("a_lo"), F.avg("max_salary").alias("a_hi")).first()
    out = rows.withColumns({"a_lo": F.lit(overall.a_lo), "a_hi": F.lit(overall.a_hi)}).join(means, ["job_role", "job_level"], "left")
    hi = F.greatest(F.coalesce("m_hi", "a_hi"), F.lit(1.0))
    lo = F.least(F.greatest(F.coalesce("m_lo", "a_lo"), F.lit(1.0)), hi)
    return out.select("posting_id", lo.alias("predicted_min"), hi.alias("predicted_max"))


def choose_salary_model(train: DataFrame) -> str:
    """Compare group means, shrunk medians and medians with feature adjustments on held-out folds
    of the training rows; a richer model must win clearly to be chosen."""
    fold_of = F.pmod(F.xxhash64("posting_id"), F.lit(SALARY_FOLDS))
    scored = None
    for k in range(SALARY_FOLDS):
        fit, valid = train.filter(fold_of != k), train.filter(fold_of == k)
        model = fit_salary_model(fit)
        truth = valid.select("posting_id", "max_salary")
        for name, pred in (
            ("means", apply_group_means(valid, group_mean_model(fit), fit)),
            ("medians", apply_salary_model(valid, model, False)),
            ("adjusted", apply_salary_model(valid, model, True)),
        ):
            err = pred.join(truth, "posting_id").select(
                F.lit(name).alias("name"), F.abs(F.col("predicted_max") - F.col("max_salary")).alias("err")
            )
            scored = err if scored is None else scored.unionByName(err)
    errors = {r.name: r.mae for r in scored.groupBy("name").agg(F.avg("err").alias("mae")).collect()}
    best = "means"
    for name in ("medians", "adjusted") if errors else ():
        if errors[name] < errors[best] * (1 - SALARY_MIN_GAIN):
            best = name
    return best


def fit_and_predict_salary(train: DataFrame, rows: DataFrame) -> DataFrame:
    kind = choose_salary_model(train)
    if kind == "means":
        return apply_group_means(rows, group_mean_model(train), train)
    return apply_salary_model(rows, fit_salary_model(train), kind == "adjusted")


def salary_training_rows(features: DataFrame) -> DataFrame:
    complete = F.col("min_salary").isNotNull() & F.col("max_salary").isNotNull()
    return features.filter(complete & (F.col("posting_id") % 10 != 0))


def predict_salary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    features = salary_feature_rows(read_job_postings(spark, data_dir)).checkpoint()
    incomplete = features.filter(F.col("min_salary").isNull() | F.col("max_salary").isNull())
    return fit_and_predict_salary(salary_training_rows(features), incomplete)


# --- roles from descriptions ---------------------------------------------------------------------

WORD_PATTERN = r"[\p{L}\p{N}+#&]+"
# Words are hashed to this many features, which bounds the model however many words there are.
ROLE_FEATURES = 1 << 16


def role_features(postings: DataFrame) -> DataFrame:
    """Adds `features`: which hashed words the description holds. A missing description has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce("job_description", F.lit(""))), F.lit(WORD_PATTERN), 0)
    hashing = HashingTF(inputCol="_words", outputCol="features", numFeatures=ROLE_FEATURES, binary=True)
    return hashing.transform(postings.withColumn("_words", words)).drop("_words")


def fit_role_model(train: DataFrame) -> tuple[list[str], NaiveBayesModel | None]:
    """(roles, naive Bayes on the presence of words); without labelled postings no model."""
    roles = [r.label for r in train.select("label").distinct().orderBy("label").collect()]
    if not roles:
        return [ROLE_LABELS[0]], None
    number = F.array_position(F.array(*map(F.lit, roles)), F.col("label")) - 1
    rows = role_features(train).select("features", number.cast("double").alias("label"))
    return roles, NaiveBayes(modelType="bernoulli").fit(rows)


def predict_roles(postings: DataFrame, model: tuple[list[str], NaiveBayesModel | None]) -> DataFrame:
    """(posting_id, predicted_role, confidence), one row per posting; without a model the first role at 0."""
    roles, bayes = model
    if bayes is None:
        return postings.select("posting_id", F.lit(roles[0]).alias("predicted_role"), F.lit(0.0).alias("confidence"))
    scored = bayes.transform(role_features(postings.select("posting_id", "job_description")))
    return scored.select(
        "posting_id",
        F.element_at(F.array(*map(F.lit, roles)), F.col("prediction").cast("int") + 1).alias("predicted_role"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def classify_role_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_postings(read_job_postings(spark, data_dir)).select("posting_id", "job_description", "job_role")
    labelled = parsed.filter(F.col("job_role").isNotNull() & (F.col("posting_id") % 10 != 0))
    return predict_roles(parsed.filter(F.col("job_role").isNull()), fit_role_model(labelled.withColumnRenamed("job_role", "label")))


# --- revenue forecast -----------------------------------------------------------------------------

FORECAST_MONTHS = 3


def store_month_history(sales: DataFrame) -> DataFrame:
    """Revenue per store and complete month; the latest month with data is treated as incomplete."""
    monthly = sales.filter(F.col("transaction_date").isNotNull()).groupBy(
        "store_id", F.date_format("transaction_date", "yyyy-MM").alias("month")
    ).agg(F.sum("total_spent").alias("revenue"))
    last = monthly.agg(F.max("month")).first()[0]
    return monthly.filter(F.col("month") < F.lit(last)).withColumn("t", month_index("month"))


def forecast_revenue(history: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Per store: least-squares trend over its months, times the chain's month-of-year index."""
    fit = history.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"),
        F.avg("revenue").alias("my"),
        F.covar_pop("t", "revenue").alias("cov"),
        F.var_pop("t").alias("var"),
    ).withColumn("slope", F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0)))
    fitted = history.join(fit, "store_id").withColumn(
        "trend", F.col("my") + F.col("slope") * (F.col("t") - F.col("mt"))
    )
    season = (
        fitted.filter(F.col("trend") > 0)
        .groupBy((F.col("t") % 12).alias("moy"))
        .agg((F.sum("revenue") / F.sum("trend")).alias("index"))
    )
    # All stores are forecast from the chain's last month on, also those that stopped selling earlier.
    last = history.agg(F.max("t")).first()[0] or 0
    steps = fit.select("store_id", "n", "mt", "my", "slope", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = steps.withColumn("t", F.lit(last) + F.col("h")).withColumn("moy", F.col("t") % 12)
    out = future.join(F.broadcast(season), "moy", "left").withColumn(
        "forecast", F.greatest(F.lit(0.0), (F.col("my") + F.col("slope") * (F.col("t") - F.col("mt"))) * F.coalesce(F.col("index"), F.lit(1.0)))
    )
    month = F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"))
    return out.select("store_id", month.alias("month"), F.col("forecast").alias("forecast_revenue"), F.col("n").alias("history_months"))


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from dated sales alone: cleaning gives undated rows a stand-in date, which is no history."""
    raw = read_cafe_transactions(spark, data_dir)
    dated = latest_transaction_versions(raw).filter(read_iso_date("transaction_date").isNotNull())
    return forecast_revenue(store_month_history(clean_keyed_rows(dated)))
