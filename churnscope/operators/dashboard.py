"""Dashboard tables and batch answers to users' questions.

The dashboard reads the small report tables (KPIs, category and stage
reports).  Answers are one ``CASE`` over the routed intent, with the figures
inlined as literals: the figures are a handful of scalars, so answering a
billion questions needs no join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import fixed_text, percent_text, thousands_text
from churnscope.functions.text import INTENT_KEYWORDS, INTENT_KEYWORDS_FIRST_VERSION, normalise_question, route_intent

ALL_OPTION = "全部"  # the "all categories" filter option

# Metric cards: order, label, metric, note. Labels read total users, churned
# users, overall churn rate, mean orders; notes read persons, share of users,
# orders per person.
CARDS = [
    (1, "总用户数", "users", "人"),
    (2, "流失用户", "churned", "人"),
    (3, "总体流失率", "churn_rate", "用户占比"),
    (4, "平均订单数", "avg_orders", "单/人"),
]

# Sentence of the risk insight: "<stage> has the highest churn rate, at <rate>.
# This is a descriptive observation and does not explain why users churn."
INSIGHT_MIDDLE = "的流失率最高，为"
INSIGHT_END = "。这是一项描述性观察，不能直接解释流失原因。"

# Answer templates per intent (users, churn, category, lifecycle, orders,
# fallback), with {placeholders} for the figures.
ANSWER_TEMPLATES = {
    "users": "数据集中共有{users}名用户。",
    "churn": "总体流失率为{churn_rate}，共有{churned}名流失用户。",
    "category": "用户数最多的偏好品类是{category}，共有{category_users}名用户。",
    "lifecycle": "{stage}的流失率最高，为{stage_rate}。该结论仅描述数据现象。",
    "orders": "用户平均订单数为{avg_orders}单，中位数为{median_orders}单。",
    "fallback": "我暂时只能回答总用户数、总体流失率、偏好品类、生命周期风险和订单情况。请换一种更具体的问法。",
}

# Answer templates of the assistant's first version; it told the number of users in the same words.
FIRST_ANSWER_TEMPLATES = {
    "users": ANSWER_TEMPLATES["users"],
    "churn": "平台整体流失率为{churn_rate}，总流失用户{churned}人。",
    "category": "用户数量最多的品类是{category}，共{category_users}位用户。",
    "lifecycle": "流失风险最高的生命周期分组是{stage}，流失率{stage_rate}。",
    "orders": "平台用户平均订单数为{avg_orders}单。",
    "fallback": "暂时无法识别该问题，请更换与用户、流失、品类、订单相关的提问。",
}


def metric_value(metrics: DataFrame, name: str):
    """Look a KPI up by name in a long (metric, value) table."""
    return F.max(F.when(F.col("metric") == name, F.col("value")))


def metric_cards(metrics: DataFrame) -> DataFrame:
    """Four display cards from the long KPI table."""
    wide = metrics.agg(*[metric_value(metrics, m).alias(m) for _, _, m, _ in CARDS])
    text = {"users": thousands_text("users"), "churned": thousands_text("churned"),
            "churn_rate": percent_text("churn_rate", 1), "avg_orders": fixed_text("avg_orders", 2)}
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(o).cast("bigint").alias("card_order"), F.lit(label).alias("label"),
                 text[m].alias("value"), F.lit(note).alias("note"))
        for o, label, m, note in CARDS])))


def category_table(categories: DataFrame, selected: str = ALL_OPTION,
                   on_unknown: str = "all") -> DataFrame:
    """Category rows for the dashboard, filtered to one category.

    ``全部`` keeps every category.  A name that is not a category keeps every
    category with ``on_unknown="all"`` and none with ``on_unknown="none"``.
    """
    if on_unknown not in ("all", "none"):
        raise ValueError("on_unknown must be 'all' or 'none'")
    exists = F.max((F.col("PreferedOrderCat") == F.lit(selected)).cast("int")) \
        .over(Window.partitionBy())
    kept = categories.withColumn("__exists", F.coalesce(exists, F.lit(0)))
    if selected != ALL_OPTION:
        match = F.col("PreferedOrderCat") == selected
        kept = kept.filter(match | (F.col("__exists") == 0) if on_unknown == "all" else match)
    return kept.select(F.col("PreferedOrderCat").alias("category"), "users",
                       percent_text("churn_rate", 1).alias("churn_rate_text"),
                       fixed_text("avg_orders", 2).alias("avg_orders_text"), "rank")


def category_filter_options(categories: DataFrame) -> DataFrame:
    """The "all" option at position 0, then each category at its rank."""
    spark = categories.sparkSession
    head = spark.createDataFrame([(0, ALL_OPTION)], "position bigint, option string")
    rest = categories.select(F.col("rank").cast("bigint").alias("position"),
                             F.col("PreferedOrderCat").alias("option"))
    return head.unionByName(rest)


def riskiest_stage(stage_report: DataFrame) -> DataFrame:
    """The stage row with the highest churn rate, ties to the lower stage number."""
    return stage_report.orderBy(F.desc_nulls_last("churn_rate"), F.asc("sort_order")).limit(1)


def largest_category(categories: DataFrame) -> DataFrame:
    """The category with the most distinct users, ties to the better report rank."""
    return categories.orderBy(F.desc("users"), F.asc("rank")).limit(1)


def risk_insight(stage_report: DataFrame) -> DataFrame:
    """One sentence naming the riskiest stage."""
    top = riskiest_stage(stage_report)
    return top.select(F.col("segment").alias("stage"), "churn_rate",
                      F.concat(F.col("segment"), F.lit(INSIGHT_MIDDLE),
                               percent_text("churn_rate", 1), F.lit(INSIGHT_END))
                      .alias("insight"))


def riskiest_segment(stage_report: DataFrame, categories: DataFrame) -> DataFrame:
    """Riskiest stage (by churn rate) and largest category (by users)."""
    stage = riskiest_stage(stage_report).select(
        F.lit("riskiest_stage").alias("pick"), F.col("segment"),
        F.col("churn_rate").cast("double").alias("value"))
    cat = largest_category(categories).select(
        F.lit("largest_category").alias("pick"), F.col("PreferedOrderCat").alias("segment"),
        F.col("users").cast("double").alias("value"))
    return stage.unionByName(cat)


def route_questions(questions: DataFrame, rules=None) -> DataFrame:
    """The first matching intent of every question."""
    return questions.select("question_id",
                            route_intent("question", INTENT_KEYWORDS if rules is None else rules)
                            .alias("intent"))


def _py_percent(x: float | None) -> str | None:
    return None if x is None else f"{Decimal(f'{x:.3f}') * 100:.1f}%"


def _py_thousands(x: float | None) -> str | None:
    return None if x is None else f"{int(round(x)):,}"


def answer_figures(metrics: DataFrame, picks: DataFrame) -> dict[str, str | None]:
    """The handful of display figures the answers quote, from two small reports."""
    m = {r["metric"]: r["value"] for r in metrics.collect()}
    p = {r["pick"]: (r["segment"], r["value"]) for r in picks.collect()}
    stage, stage_rate = p.get("riskiest_stage", (None, None))
    category, category_users = p.get("largest_category", (None, None))
    median = m.get("median_orders")
    return {
        "users": _py_thousands(m.get("users")),
        "churned": _py_thousands(m.get("churned")),
        "churn_rate": _py_percent(m.get("churn_rate")),
        "category": category,
        "category_users": _py_thousands(category_users),
        "stage": stage,
        "stage_rate": _py_percent(stage_rate),
        "avg_orders": None if m.get("avg_orders") is None else f"{m['avg_orders']:.2f}",
        "median_orders": None if median is None else f"{median:.0f}",
    }


def first_version_figures(figures: dict[str, str | None]) -> dict[str, str | None]:
    """The figures as the first assistant wrote them: churned users and the category's users without separators."""
    plain = {k: figures[k].replace(",", "") for k in ("churned", "category_users") if figures.get(k)}
    return figures | plain


def answer_texts(figures: dict[str, str | None], templates: dict[str, str] = ANSWER_TEMPLATES) -> dict[str, str | None]:
    """Answer sentence per intent; an answer whose figures are missing is null."""
    out = {}
    for intent, template in templates.items():
        try:
            needed = {k: figures[k] for k in figures if "{" + k + "}" in template}
            out[intent] = (None if any(v is None for v in needed.values())
                           else template.format(**needed))
        except KeyError:
            out[intent] = None
    return out


def _answer(intent: str, answers: dict[str, str | None]) -> Column:
    """The answer to the intent in a column; null for an intent without one."""
    expr = F.when(F.col(intent).isNull(), F.lit(None).cast("string"))
    for known, text in answers.items():
        expr = expr.when(F.col(intent) == F.lit(known), F.lit(text).cast("string"))
    return expr


def answer_questions(questions: DataFrame, answers: dict[str, str | None],
                     rules=None) -> DataFrame:
    """Intent and answer per question; invalid questions get no answer."""
    routed = route_questions(questions, rules)
    return routed.select("question_id", "intent", _answer("intent", answers).alias("answer"))


def assistant_comparison(questions: DataFrame, current: dict[str, str | None], first: dict[str, str | None]) -> DataFrame:
    """Each distinct question with how often and by how many users it was asked, and both assistants' answers.

    Questions that differ only in ASCII case, ASCII spaces or white space around
    them are one; null and blank ones are left out.  Texts are routed after they
    were counted, so a question asked a million times is routed once.
    """
    texts = questions.select(normalise_question("question").alias("question_text"), "user_name").where("question_text != ''")
    asked = texts.groupBy("question_text").agg(F.count("*").alias("asked"), F.count_distinct("user_name").alias("users"))
    routed = (asked.withColumn("first_intent", route_intent("question_text", INTENT_KEYWORDS_FIRST_VERSION))
              .withColumn("current_intent", route_intent("question_text")))
    return routed.select("question_text", "asked", "users", "first_intent", _answer("first_intent", first).alias("first_answer"),
                         "current_intent", _answer("current_intent", current).alias("current_answer"))


def dashboard_json_records(cards: DataFrame, table: DataFrame) -> DataFrame:
    """Cards and category rows as JSON objects, null fields kept."""
    opts = {"ignoreNullFields": "false"}
    card_json = cards.select(
        F.lit("metrics").alias("feed"), F.col("card_order").cast("bigint").alias("record_no"),
        F.to_json(F.struct("label", "value", "note"), opts).alias("json"))
    cat_json = table.select(
        F.lit("categories").alias("feed"), F.col("rank").cast("bigint").alias("record_no"),
        F.to_json(F.struct("category", "users", F.col("churn_rate_text").alias("churn_rate"),
                           F.col("avg_orders_text").alias("avg_orders")), opts).alias("json"))
    return card_json.unionByName(cat_json)
