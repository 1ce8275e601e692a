"""Modelling inputs: customers, feature schema, exact stratified split, feature matrix.

Statistics of the preprocessing (medians, means, population deviations, modes,
category vocabularies) are fitted on the train split in a few aggregates and
reach the driver as scalars.  They become fitted pipeline stages: a SQL
projection fills and scales, an indexer and an encoder turn categories into 0/1
entries.  The stages save and reload inside a ``PipelineModel`` and score raw
rows unchanged.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.stages import mobile_login_flag, stage_label
from churnscope.operators.cleaning import cast_label_flags, standardize_categories
from churnscope.operators.quantiles import column_quantiles
from churnscope.operators.snapshots import latest_profile_snapshot
from churnscope.schema import BUSINESS_COLUMNS, CLEANED_COLUMNS

ID_COL = "CustomerID"
TARGET = "Churn"
SEED = 42
TEST_FRACTION = 0.2

# Numeric model inputs, in feature order.
NUMERIC_FEATURES = ["Tenure", "CityTier", "WarehouseToHome", "HourSpendOnApp",
                    "NumberOfDeviceRegistered", "SatisfactionScore", "NumberOfAddress",
                    "Complain", "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount",
                    "DaySinceLastOrder", "CashbackAmount", "IsMobileLogin"]
# Categorical model inputs, in feature order.
CATEGORICAL_FEATURES = ["PreferredLoginDevice", "PreferredPaymentMode", "Gender",
                        "PreferedOrderCat", "MaritalStatus", "TenureGroup"]
DERIVED_FEATURES = ["TenureGroup", "IsMobileLogin"]

# Hash-prefix buckets per class for the exact split; the cut-off bucket of a
# class is the only one whose rows are ranked, so it holds about n / 4096 rows.
SPLIT_BUCKET_BITS = 12

FEATURES_VECTOR = "features_vec"


def model_rows(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows with valid labels, standardised and with the derived columns, gaps left unfilled."""
    standard = standardize_categories(cast_label_flags(profiles).valid, aliases)
    return standard.withColumns({"TenureGroup": stage_label("Tenure"),
                                 "IsMobileLogin": mobile_login_flag("PreferredLoginDevice")})


def model_customers(profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """One current, valid-label, standardised row per customer, gaps left unfilled."""
    latest = latest_profile_snapshot(profiles).select(*BUSINESS_COLUMNS)
    return model_rows(latest, aliases).select(*CLEANED_COLUMNS)


def feature_schema(df: DataFrame) -> DataFrame:
    """Role and handling of each column, by the first rule that applies."""
    rows = []
    for f in df.schema.fields:
        dtype = f.dataType.simpleString().lower()
        if f.name == ID_COL:
            role, action, reason = "identifier", "drop", "row key, carries no signal"
        elif f.name == TARGET:
            role, action, reason = "target", "separate", "label to predict"
        elif f.name in DERIVED_FEATURES:
            role, action, reason = "derived_feature", "candidate", "computed during cleaning"
        elif isinstance(f.dataType, T.StringType):
            role, action, reason = "categorical_feature", "one_hot", "text category"
        else:
            role, action, reason = ("numeric_feature", "numeric_pipeline",
                                    "number; integer codes are treated as numbers")
        rows.append((f.name, dtype, role, action, reason))
    return df.sparkSession.createDataFrame(
        rows, "feature string, dtype string, role string, action string, reason string") \
        .coalesce(1)


def split_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION
                 ) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(f * n), leftovers by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    t = math.ceil(test_fraction * n - 1e-9)
    exact = {c: t * k / n for c, k in class_counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = t - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(customers: DataFrame, seed: int = SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Exact-size stratified train/test split, independent of row order and partitioning.

    Rows of a class are ordered by a seeded 64-bit hash of the id; the first
    quota rows are test.  Counts per (class, hash-prefix bucket) locate each
    class's cut-off bucket; only that bucket's rows are ranked.
    """
    bits = SPLIT_BUCKET_BITS
    keyed = customers.select(ID_COL, TARGET).withColumns({
        "__h": F.xxhash64(F.lit(seed), F.col(ID_COL)),
    }).withColumn("__b", F.shiftright(F.col("__h"), 64 - bits))
    counts = keyed.groupBy(TARGET, "__b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict[int, dict[int, int]] = {}
    for r in counts:
        per_class.setdefault(r[TARGET], {})[r["__b"]] = r["n"]
    quotas = split_quotas({c: sum(b.values()) for c, b in per_class.items()}, test_fraction)

    cut = {}  # class -> (cut-off bucket, rows needed from it)
    for c, buckets in per_class.items():
        need = quotas[c]
        chosen = None
        for b in sorted(buckets):
            if need <= buckets[b]:
                chosen = (b, need)
                break
            need -= buckets[b]
        cut[c] = chosen if chosen is not None else (max(buckets) + 1, 0)

    below = F.lit(False)
    at = F.lit(False)
    need_expr = F.lit(0)
    for c, (b, k) in cut.items():
        is_c = F.col(TARGET) == F.lit(c)
        below = below | (is_c & (F.col("__b") < F.lit(b)))
        at = at | (is_c & (F.col("__b") == F.lit(b)))
        need_expr = F.when(is_c, F.lit(k)).otherwise(need_expr)

    boundary = keyed.filter(at)
    w = Window.partitionBy(TARGET, "__b").orderBy("__h", ID_COL)
    boundary = boundary.withColumn(
        "split", F.when(F.row_number().over(w) <= need_expr, F.lit("test")).otherwise("train"))
    rest = keyed.filter(~at).withColumn("split", F.when(below, F.lit("test"))
                                        .otherwise(F.lit("train")))
    return boundary.unionByName(rest).select(ID_COL, TARGET, "split")


def stratified_folds(customers: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Deal each class into ``folds`` folds whose sizes differ by at most one, whatever the row order.

    Rows of a class are numbered in the order of a seeded hash and dealt out in
    turn.  They are numbered within buckets of the hash, which start after the
    rows of the buckets before them, so no task sorts a whole class.
    """
    keyed = customers.select(ID_COL, TARGET, F.xxhash64(F.lit(seed), F.lit("fold"), F.col(ID_COL)).alias("__h"))
    keyed = keyed.withColumn("__b", F.shiftright("__h", 64 - SPLIT_BUCKET_BITS))
    before = Window.partitionBy(TARGET).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(TARGET, "__b").agg(F.count(F.lit(1)).alias("n"))
              .select(TARGET, "__b", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")))
    place = F.col("__start") + F.row_number().over(Window.partitionBy(TARGET, "__b").orderBy("__h", ID_COL)) - 1
    # One row per class and bucket of the hash.
    return keyed.join(F.broadcast(starts), [TARGET, "__b"]).select(ID_COL, TARGET, (place % folds).cast("int").alias("fold"))


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, churners and churn rate per split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(TARGET) == 1).alias("churn_count")).withColumn(
        "churn_rate", F.col("churn_count") / F.col("rows"))


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


@dataclass
class Preprocessing:
    """Fitted train-split statistics and the feature names they produce."""

    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    vocab: dict = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            names += [f"cat__{c}_{v}" for v in self.vocab[c]]
        return names

    def statement(self) -> str:
        """SQL that fills and scales the numbers and fills the categories."""
        cols = []
        for i, c in enumerate(NUMERIC_FEATURES):
            filled = f"coalesce(CAST(`{c}` AS DOUBLE), {_sql_literal(self.medians[c])})"
            scaled = f"({filled} - {_sql_literal(self.means[c])}) / {_sql_literal(self.stds[c] or 1.0)}"
            cols.append(f"CAST({scaled} AS DOUBLE) AS `__number{i}`")
        for i, c in enumerate(CATEGORICAL_FEATURES):
            cols.append(f"coalesce(`{c}`, {_sql_literal(self.modes[c])}) AS `__category{i}`")
        return f"SELECT *, {', '.join(cols)} FROM __THIS__"

    def pipeline(self) -> PipelineModel:
        """The fitted preprocessing as saveable pipeline stages.

        The indexer gives a category that the train rows lack an index of its
        own, which the encoder leaves out: all its entries are 0.
        """
        numbers = [f"__number{i}" for i in range(len(NUMERIC_FEATURES))]
        places = range(len(CATEGORICAL_FEATURES))
        categories, indices, entries = ([f"__{kind}{i}" for i in places]
                                        for kind in ("category", "index", "entries"))
        indexer = PipelineModel(stages=[
            StringIndexerModel.from_labels(self.vocab[c], categories[i], indices[i], "keep")
            for i, c in enumerate(CATEGORICAL_FEATURES)])
        # The encoder learns its widths from the indexer's column metadata; no rows are needed.
        no_rows = SparkSession.active().createDataFrame(
            [], ", ".join(f"{c} string" for c in categories))
        encoder = OneHotEncoder(inputCols=indices, outputCols=entries, dropLast=True) \
            .fit(indexer.transform(no_rows))
        assembler = VectorAssembler(inputCols=numbers + entries, outputCol=FEATURES_VECTOR)
        return PipelineModel(stages=[SQLTransformer(statement=self.statement()), indexer,
                                     encoder, assembler])


def fit_preprocessing(customers: DataFrame, split: DataFrame) -> Preprocessing:
    """Fit medians, z-score statistics, modes and vocabularies on the train rows.

    The train rows are persisted for three passes: medians; means and population
    deviations; and rows per (column, category), which give the vocabularies and
    the modes (of equally frequent values the first in byte order).
    """
    train = (customers.join(split.filter(F.col("split") == "train").select(ID_COL), ID_COL)
             .select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        medians = {c: q[0] for c, q in column_quantiles(train, NUMERIC_FEATURES, [0.5]).items()}
        filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
                  for c in NUMERIC_FEATURES}
        stats = train.agg(
            *[F.avg(filled[c]).alias(f"m_{c}") for c in NUMERIC_FEATURES],
            *[F.stddev_pop(filled[c]).alias(f"s_{c}") for c in NUMERIC_FEATURES]).first()
        counts = train.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
            for c in CATEGORICAL_FEATURES]))).filter(F.col("value").isNotNull()) \
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    finally:
        train.unpersist()
    means = {c: stats[f"m_{c}"] or 0.0 for c in NUMERIC_FEATURES}
    stds = {c: stats[f"s_{c}"] or 0.0 for c in NUMERIC_FEATURES}
    frequency = {c: {} for c in CATEGORICAL_FEATURES}
    for r in counts:
        frequency[r["column"]][r["value"]] = r["n"]
    vocab = {c: sorted(found, key=lambda v: v.encode("utf-8")) for c, found in frequency.items()}
    modes = {c: max(vocab[c], key=frequency[c].get, default=None) for c in CATEGORICAL_FEATURES}
    return Preprocessing(medians=medians, means=means, stds=stds, modes=modes, vocab=vocab)


def feature_matrix(customers: DataFrame, split: DataFrame, prep: Preprocessing) -> DataFrame:
    """CustomerID, split, Churn and the feature array for every modelling customer."""
    joined = customers.join(split.select(ID_COL, "split"), ID_COL)
    out = prep.pipeline().transform(joined)
    return out.select(ID_COL, "split", TARGET,
                      vector_to_array(F.col(FEATURES_VECTOR)).alias("features"))


def named_matrix(matrix: DataFrame, names: list[str]) -> DataFrame:
    """CustomerID and one column per feature.

    Column names of a table must differ in more than case, so a feature whose
    name does not carries its 1-based position too.
    """
    taken = Counter(n.lower() for n in names)
    return matrix.select(ID_COL, *[
        F.col("features")[i].alias(n if taken[n.lower()] == 1 else f"{n} ({i + 1})")
        for i, n in enumerate(names)])


def named_values(matrix: DataFrame, names: list[str]) -> DataFrame:
    """One row per customer and feature: its 1-based position, name and value."""
    entries = matrix.select(ID_COL, F.posexplode("features").alias("at", "value"))
    position = F.col("at") + 1
    return entries.select(ID_COL, position.cast("bigint").alias("position"),
                          F.element_at(F.lit(names), position).alias("feature"), "value")


def feature_matrix_check(matrix: DataFrame) -> DataFrame:
    """Equal width and finite entries over every feature vector."""
    width_row = (matrix.filter(F.col("split") == "train")
                 .agg(F.max(F.size("features")).alias("w")).first())
    width = width_row["w"] if width_row else None
    bad = F.exists("features", lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x) == F.lit(float("inf"))))
    nonfinite = F.aggregate("features", F.lit(0).cast("bigint"),
                            lambda acc, x: acc + F.when(x.isNull() | F.isnan(x)
                                                        | (F.abs(x) == F.lit(float("inf"))), 1)
                            .otherwise(0))
    wrong = (F.size("features") != F.lit(width)) if width is not None else F.lit(False)
    agg = matrix.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.coalesce(wrong, F.lit(True))).alias("wrong_width_rows"),
                     F.coalesce(F.sum(F.when(bad, nonfinite).otherwise(0)), F.lit(0))
                     .alias("non_finite_values"))
    return agg.select(F.col("rows").cast("bigint"),
                      F.lit(width).cast("bigint").alias("width"),
                      F.col("wrong_width_rows").cast("bigint"),
                      F.col("non_finite_values").cast("bigint"),
                      ((F.col("wrong_width_rows") == 0) & (F.col("non_finite_values") == 0))
                      .alias("passed"))
