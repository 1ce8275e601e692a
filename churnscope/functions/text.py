"""Question text normalisation and keyword intent routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intent keywords of the assistant, first matching intent wins:
# users, churn, category, lifecycle, orders.
INTENT_KEYWORDS = [
    ("users", ["多少用户", "用户数", "总用户"]),
    ("churn", ["流失率", "流失比例"]),
    ("category", ["品类", "类别", "最受欢迎"]),
    ("lifecycle", ["新用户", "任期", "生命周期", "高风险"]),
    ("orders", ["订单", "下单"]),
]

# An earlier keyword set of the assistant, kept as an alternative preset.
INTENT_KEYWORDS_FIRST_VERSION = [
    ("users", ["多少用户", "用户数", "总用户"]),
    ("churn", ["流失率", "流失人数", "流失"]),
    ("category", ["品类", "哪个品类用户最多", "偏好品类"]),
    ("lifecycle", ["生命周期", "风险最高", "新用户"]),
    ("orders", ["订单", "平均订单"]),
]

# Keyword presets by name.
KEYWORD_PRESETS = {"current": INTENT_KEYWORDS, "first_version": INTENT_KEYWORDS_FIRST_VERSION}

INVALID_INTENT = "invalid"
FALLBACK_INTENT = "fallback"

# Unicode white space trimmed from both ends of a question: the ASCII
# controls tab to carriage return, the file/group/record/unit separators,
# space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space U+3000.
UNICODE_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Trim leading and trailing Unicode white space (linear in the text length)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalise_question(c) -> Column:
    """Trim Unicode white space, delete ASCII spaces, lower-case."""
    return F.lower(F.replace(strip_unicode(c), F.lit(" "), F.lit("")))


def route_intent(c, rules=None) -> Column:
    """First intent whose keyword occurs in the normalised text.

    Null or blank text gives ``invalid``; no match gives ``fallback``.
    """
    rules = INTENT_KEYWORDS if rules is None else rules
    text = normalise_question(c)
    expr = F.when(text.isNull() | (text == ""), F.lit(INVALID_INTENT))
    for intent, words in rules:
        cond = None
        for w in words:
            hit = F.contains(text, F.lit(w.replace(" ", "").lower()))
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(intent))
    return expr.otherwise(F.lit(FALLBACK_INTENT))
