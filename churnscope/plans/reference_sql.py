"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a complete query over the input tables registered as views
under their own names (``churn_profiles``, ``value_aliases``,
``product_listings``, ``questions``).  The test suite runs them on DuckDB and
compares the Spark jobs' results with them.
"""

from __future__ import annotations

from churnscope.schema import CLEANED_SCHEMA, PROFILE_SCHEMA

_BUSINESS = ("CustomerID, Churn, Tenure, PreferredLoginDevice, CityTier, WarehouseToHome, "
             "PreferredPaymentMode, Gender, HourSpendOnApp, NumberOfDeviceRegistered, "
             "PreferedOrderCat, SatisfactionScore, MaritalStatus, NumberOfAddress, Complain, "
             "OrderAmountHikeFromlastYear, CouponUsed, OrderCount, DaySinceLastOrder, "
             "CashbackAmount")

_STAGE_ORDER = """CASE WHEN {t} = 0 THEN 1 WHEN {t} > 0 AND {t} <= 6 THEN 2
  WHEN {t} > 6 AND {t} <= 12 THEN 3 WHEN {t} > 12 AND {t} <= 24 THEN 4 WHEN {t} > 24 THEN 5 END"""

_STAGE_LABEL = """CASE {o} WHEN 1 THEN '新用户' WHEN 2 THEN '0-6个月' WHEN 3 THEN '7-12个月'
  WHEN 4 THEN '13-24个月' WHEN 5 THEN '24个月以上' END"""


def _stage_order(t: str) -> str:
    return _STAGE_ORDER.format(t=t)


def _stage_label(t: str) -> str:
    return _STAGE_LABEL.format(o=_stage_order(t))


def _alias(col: str, src: str = "f") -> str:
    return (f"coalesce((SELECT max(a.standard_value) FROM value_aliases a "
            f"WHERE a.column_name = '{col}' AND a.raw_value = {src}.{col}), {src}.{col})")


# Deduplicated rows with median-filled gaps, as CTEs ending in ``f``.
IMPUTED_CTE = f"""
dedup AS (SELECT DISTINCT {_BUSINESS} FROM churn_profiles),
med AS (SELECT quantile_cont(Tenure, 0.5) AS m_t, quantile_cont(WarehouseToHome, 0.5) AS m_w,
  quantile_cont(HourSpendOnApp, 0.5) AS m_h, quantile_cont(OrderAmountHikeFromlastYear, 0.5) AS m_o,
  quantile_cont(CouponUsed, 0.5) AS m_c, quantile_cont(OrderCount, 0.5) AS m_n,
  quantile_cont(DaySinceLastOrder, 0.5) AS m_d FROM dedup),
f AS (SELECT CustomerID, Churn, coalesce(Tenure, m_t) AS Tenure, PreferredLoginDevice, CityTier,
  coalesce(WarehouseToHome, m_w) AS WarehouseToHome, PreferredPaymentMode, Gender,
  coalesce(HourSpendOnApp, m_h) AS HourSpendOnApp, NumberOfDeviceRegistered, PreferedOrderCat,
  SatisfactionScore, MaritalStatus, NumberOfAddress, Complain,
  coalesce(OrderAmountHikeFromlastYear, m_o) AS OrderAmountHikeFromlastYear,
  coalesce(CouponUsed, m_c) AS CouponUsed, coalesce(OrderCount, m_n) AS OrderCount,
  coalesce(DaySinceLastOrder, m_d) AS DaySinceLastOrder, CashbackAmount
  FROM dedup CROSS JOIN med)
"""

# The cleaned customer table as CTEs ending in ``cleaned``.
CLEANED_CTE = IMPUTED_CTE.rstrip() + f""",
r AS (SELECT CustomerID, Churn, Tenure, {_alias('PreferredLoginDevice')} AS PreferredLoginDevice,
  CityTier, WarehouseToHome, {_alias('PreferredPaymentMode')} AS PreferredPaymentMode, Gender,
  HourSpendOnApp, NumberOfDeviceRegistered, {_alias('PreferedOrderCat')} AS PreferedOrderCat,
  SatisfactionScore, MaritalStatus, NumberOfAddress, Complain, OrderAmountHikeFromlastYear,
  CouponUsed, OrderCount, DaySinceLastOrder, CashbackAmount FROM f),
cleaned AS (SELECT {_BUSINESS}, {_stage_label('Tenure')} AS TenureGroup,
  CAST(CASE WHEN PreferredLoginDevice = 'Mobile Phone' THEN 1 ELSE 0 END AS BIGINT) AS IsMobileLogin
  FROM r WHERE Churn IN (0, 1) AND Complain IN (0, 1))
"""


def _with_cleaned(select: str) -> str:
    return "WITH " + CLEANED_CTE + select


CLEAN_PROFILES_SQL = _with_cleaned("SELECT * FROM cleaned")

LIFECYCLE_RISK_REPORT_SQL = f"""
WITH m AS (SELECT quantile_cont(Tenure, 0.5) AS mt FROM churn_profiles),
s AS (SELECT {_stage_order('coalesce(Tenure, mt)')} AS stage_order, Churn
      FROM churn_profiles CROSS JOIN m)
SELECT CAST(stage_order AS BIGINT) AS stage_order, {_STAGE_LABEL.format(o='stage_order')} AS stage,
  CAST(count(*) AS BIGINT) AS users, CAST(count(*) FILTER (WHERE Churn = 1) AS BIGINT) AS churned,
  avg(Churn) AS churn_rate
FROM s WHERE stage_order IS NOT NULL GROUP BY stage_order
"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_BUSINESS} FROM churn_profiles"

IMPUTE_MEDIANS_SQL = "WITH " + IMPUTED_CTE + "SELECT * FROM f"

STANDARDIZE_CATEGORIES_SQL = f"""
SELECT CustomerID, Churn, Tenure, {_alias('PreferredLoginDevice')} AS PreferredLoginDevice,
  CityTier, WarehouseToHome, {_alias('PreferredPaymentMode')} AS PreferredPaymentMode, Gender,
  HourSpendOnApp, NumberOfDeviceRegistered, {_alias('PreferedOrderCat')} AS PreferedOrderCat,
  SatisfactionScore, MaritalStatus, NumberOfAddress, Complain, OrderAmountHikeFromlastYear,
  CouponUsed, OrderCount, DaySinceLastOrder, CashbackAmount, source_file, source_row,
  extracted_at, loaded_at FROM churn_profiles f
"""

CAST_LABEL_FLAGS_SQL = """
SELECT * FROM churn_profiles WHERE Churn IN (0, 1) AND Complain IN (0, 1)
"""

DERIVE_PROFILE_COLUMNS_SQL = f"""
WITH s AS (SELECT CustomerID, Tenure, {_alias('PreferredLoginDevice')} AS PreferredLoginDevice
           FROM churn_profiles f)
SELECT CustomerID, Tenure, PreferredLoginDevice, {_stage_label('Tenure')} AS TenureGroup,
  CAST({_stage_order('Tenure')} AS BIGINT) AS tenure_stage,
  CASE WHEN Tenure > 0 AND Tenure <= 10 THEN '0-10月' WHEN Tenure > 10 AND Tenure <= 20 THEN '10-20月'
       WHEN Tenure > 20 AND Tenure <= 30 THEN '20-30月' WHEN Tenure > 30 AND Tenure <= 60 THEN '30-60月'
       WHEN Tenure > 60 AND Tenure <= 100 THEN '60月以上' END AS tenure_bin,
  CAST(CASE WHEN PreferredLoginDevice = 'Mobile Phone' THEN 1 ELSE 0 END AS BIGINT) AS IsMobileLogin
FROM s
"""

CHART_FILL_DEFAULTS_SQL = """
WITH m AS (SELECT avg(HourSpendOnApp) AS mh FROM churn_profiles)
SELECT CustomerID, coalesce(Tenure, 0.0) AS Tenure, coalesce(HourSpendOnApp, mh) AS HourSpendOnApp,
  Churn, Complain FROM churn_profiles CROSS JOIN m
"""

OVERALL_METRICS_SQL = _with_cleaned("""
, a AS (SELECT CAST(count(*) AS DOUBLE) AS users, CAST(count(DISTINCT CustomerID) AS DOUBLE) AS du,
  CAST(sum(Churn) AS DOUBLE) AS churned, avg(OrderCount) AS ao, quantile_cont(OrderCount, 0.5) AS mo,
  avg(CouponUsed) AS ac, avg(CashbackAmount) AS acb, avg(HourSpendOnApp) AS ah,
  avg(SatisfactionScore) AS asat, avg(DaySinceLastOrder) AS ad FROM cleaned)
SELECT * FROM (VALUES ('users'), ('distinct_users'), ('churned'), ('churn_rate'), ('avg_orders'),
  ('median_orders'), ('avg_coupons'), ('avg_cashback'), ('avg_app_hours'), ('avg_satisfaction'),
  ('avg_days_since_order')) v(metric) CROSS JOIN LATERAL (SELECT CASE metric
  WHEN 'users' THEN users WHEN 'distinct_users' THEN du WHEN 'churned' THEN churned
  WHEN 'churn_rate' THEN churned / users WHEN 'avg_orders' THEN ao WHEN 'median_orders' THEN mo
  WHEN 'avg_coupons' THEN ac WHEN 'avg_cashback' THEN acb WHEN 'avg_app_hours' THEN ah
  WHEN 'avg_satisfaction' THEN asat ELSE ad END AS value FROM a)
""".replace("\n, a AS", ", a AS", 1))

TENURE_ANALYSIS_SQL = _with_cleaned("""
SELECT TenureGroup, CAST(CASE TenureGroup WHEN '新用户' THEN 1 WHEN '0-6个月' THEN 2
  WHEN '7-12个月' THEN 3 WHEN '13-24个月' THEN 4 WHEN '24个月以上' THEN 5 END AS BIGINT) AS tenure_stage,
  CAST(count(DISTINCT CustomerID) AS BIGINT) AS users, CAST(sum(Churn) AS BIGINT) AS churned,
  avg(Churn) AS churn_rate, avg(OrderCount) AS avg_orders, avg(CashbackAmount) AS avg_cashback,
  avg(DaySinceLastOrder) AS avg_days_since_order
FROM cleaned WHERE TenureGroup IS NOT NULL GROUP BY TenureGroup
""")

COMPLAINT_ANALYSIS_SQL = _with_cleaned("""
SELECT Complain, CASE Complain WHEN 0 THEN '无投诉' WHEN 1 THEN '有投诉' END AS complaint_status,
  CAST(count(DISTINCT CustomerID) AS BIGINT) AS users, CAST(sum(Churn) AS BIGINT) AS churned,
  avg(Churn) AS churn_rate, avg(SatisfactionScore) AS avg_satisfaction, avg(OrderCount) AS avg_orders
FROM cleaned GROUP BY Complain
""")

CATEGORY_ANALYSIS_SQL = _with_cleaned("""
, t AS (SELECT count(*) AS n FROM cleaned),
g AS (SELECT PreferedOrderCat, CAST(count(DISTINCT CustomerID) AS BIGINT) AS users,
  avg(Churn) AS churn_rate, avg(OrderCount) AS avg_orders, avg(CouponUsed) AS avg_coupons,
  avg(CashbackAmount) AS avg_cashback FROM cleaned WHERE PreferedOrderCat IS NOT NULL
  GROUP BY PreferedOrderCat)
SELECT PreferedOrderCat, users, churn_rate, avg_orders, avg_coupons, avg_cashback,
  users / n AS user_share,
  CAST(row_number() OVER (ORDER BY churn_rate DESC, users DESC, PreferedOrderCat) AS BIGINT) AS rank
FROM g CROSS JOIN t
""".replace("\n, t AS", ", t AS", 1))

PAYMENT_ANALYSIS_SQL = _with_cleaned("""
SELECT PreferredPaymentMode, CAST(count(DISTINCT CustomerID) AS BIGINT) AS users,
  avg(Churn) AS churn_rate, avg(OrderCount) AS avg_orders, avg(CouponUsed) AS avg_coupons,
  avg(CashbackAmount) AS avg_cashback,
  CAST(row_number() OVER (ORDER BY count(DISTINCT CustomerID) DESC, PreferredPaymentMode) AS BIGINT)
    AS rank
FROM cleaned WHERE PreferredPaymentMode IS NOT NULL GROUP BY PreferredPaymentMode
""")

CHURN_BEHAVIOR_SQL = _with_cleaned("""
SELECT Churn, CASE Churn WHEN 0 THEN '未流失' WHEN 1 THEN '已流失' END AS user_status,
  CAST(count(DISTINCT CustomerID) AS BIGINT) AS users, avg(OrderCount) AS avg_orders,
  avg(CouponUsed) AS avg_coupons, avg(CashbackAmount) AS avg_cashback,
  avg(HourSpendOnApp) AS avg_app_hours, avg(SatisfactionScore) AS avg_satisfaction,
  avg(DaySinceLastOrder) AS avg_days_since_order
FROM cleaned GROUP BY Churn
""")

SEGMENT_ANALYSIS_SQL = _with_cleaned("""
SELECT TenureGroup AS segment, CAST(count(*) AS BIGINT) AS users, CAST(sum(Churn) AS BIGINT) AS churned,
  avg(Churn) AS churn_rate, avg(OrderCount) AS avg_orders, avg(SatisfactionScore) AS avg_satisfaction,
  avg(DaySinceLastOrder) AS avg_days_since_order,
  CAST(CASE TenureGroup WHEN '新用户' THEN 1 WHEN '0-6个月' THEN 2 WHEN '7-12个月' THEN 3
    WHEN '13-24个月' THEN 4 WHEN '24个月以上' THEN 5 END AS BIGINT) AS sort_order
FROM cleaned WHERE TenureGroup IS NOT NULL GROUP BY TenureGroup
""")

TENURE_COMPLAINT_CROSS_SQL = _with_cleaned("""
SELECT TenureGroup, Complain, CASE Complain WHEN 0 THEN '无投诉' WHEN 1 THEN '有投诉' END
  AS complaint_status, CAST(count(DISTINCT CustomerID) AS BIGINT) AS users,
  CAST(sum(Churn) AS BIGINT) AS churned, avg(Churn) AS churn_rate, avg(OrderCount) AS avg_orders,
  CASE WHEN count(DISTINCT CustomerID) < 30 THEN '小样本' ELSE '正常样本' END AS sample_flag
FROM cleaned WHERE TenureGroup IS NOT NULL GROUP BY TenureGroup, Complain
""")

CROSS_ANALYSIS_SQL = _with_cleaned("""
, g AS (SELECT TenureGroup AS segment_1, CAST(Complain AS VARCHAR) AS segment_2,
  CAST(count(*) AS BIGINT) AS users, CAST(sum(Churn) AS BIGINT) AS churned, avg(Churn) AS churn_rate,
  avg(SatisfactionScore) AS avg_satisfaction FROM cleaned
  WHERE TenureGroup IS NOT NULL AND Complain IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN users < 30 THEN '小样本' ELSE '可观察' END AS sample_flag,
  CAST(row_number() OVER (ORDER BY churn_rate DESC, segment_1, segment_2) AS BIGINT) AS rank FROM g
""".replace("\n, g AS", ", g AS", 1))

PIVOT_CROSS_TABLE_SQL = _with_cleaned("""
SELECT Tenure,
  CAST(count(DISTINCT CASE WHEN Complain = 0 THEN CustomerID END) AS BIGINT) AS users_no_complaint,
  CAST(count(DISTINCT CASE WHEN Complain = 1 THEN CustomerID END) AS BIGINT) AS users_complaint,
  avg(CASE WHEN Complain = 0 THEN Churn END) AS churn_rate_no_complaint,
  avg(CASE WHEN Complain = 1 THEN Churn END) AS churn_rate_complaint
FROM cleaned WHERE Tenure IS NOT NULL GROUP BY Tenure
""")

PIVOT_USER_COUNT_SQL = _with_cleaned("""
SELECT Tenure,
  CAST(count(DISTINCT CASE WHEN Complain = 0 THEN CustomerID END) AS BIGINT) AS users_no_complaint,
  CAST(count(DISTINCT CASE WHEN Complain = 1 THEN CustomerID END) AS BIGINT) AS users_complaint
FROM cleaned WHERE Tenure IS NOT NULL GROUP BY Tenure
""")

PIVOT_CHURN_RATE_SQL = _with_cleaned("""
SELECT Tenure, avg(CASE WHEN Complain = 0 THEN Churn END) AS churn_rate_no_complaint,
  avg(CASE WHEN Complain = 1 THEN Churn END) AS churn_rate_complaint
FROM cleaned WHERE Tenure IS NOT NULL GROUP BY Tenure
""")

PROFILE_DISTRIBUTION_SQL = _with_cleaned("""
, l AS (SELECT 'TenureGroup' AS dimension, TenureGroup AS value FROM cleaned
  UNION ALL SELECT 'PreferedOrderCat', PreferedOrderCat FROM cleaned
  UNION ALL SELECT 'PreferredPaymentMode', PreferredPaymentMode FROM cleaned
  UNION ALL SELECT 'PreferredLoginDevice', PreferredLoginDevice FROM cleaned
  UNION ALL SELECT 'CityTier', CAST(CityTier AS VARCHAR) FROM cleaned),
t AS (SELECT count(*) AS n FROM cleaned)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS users, count(*) / max(n) AS share
FROM l CROSS JOIN t GROUP BY dimension, value
""".replace("\n, l AS", ", l AS", 1))

_CHART = """WITH m AS (SELECT avg(HourSpendOnApp) AS mh FROM churn_profiles),
c AS (SELECT CustomerID, coalesce(Tenure, 0.0) AS Tenure, Churn, Complain FROM churn_profiles)
"""

STAGE_CHURN_SERIES_SQL = _CHART + f"""
, s AS (SELECT {_stage_order('Tenure')} AS o, Churn FROM c)
SELECT {_STAGE_LABEL.format(o='o')} AS stage, CAST(o AS BIGINT) AS stage_order,
  100.0 * avg(Churn) AS churn_pct FROM s WHERE o IS NOT NULL GROUP BY o
"""

TENURE_TREND_SERIES_SQL = _CHART + """
SELECT Tenure, Complain, 100.0 * avg(Churn) AS churn_pct FROM c WHERE Complain IS NOT NULL
GROUP BY Tenure, Complain
"""

CATEGORY_SHARE_SERIES_SQL = _with_cleaned("""
, g AS (SELECT PreferedOrderCat, CAST(count(*) AS BIGINT) AS users FROM cleaned
  WHERE PreferedOrderCat IS NOT NULL GROUP BY 1)
SELECT PreferedOrderCat, users, round_even(1000.0 * users / sum(users) OVER (), 0) / 10 AS pct FROM g
""".replace("\n, g AS", ", g AS", 1))

SCATTER_DENSITY_GRID_SQL = _with_cleaned("""
SELECT CAST(floor(OrderCount / 1.0) AS BIGINT) AS order_bin,
  CAST(floor(CashbackAmount / 25.0) AS BIGINT) AS cashback_bin, Churn,
  CAST(count(*) AS BIGINT) AS points
FROM cleaned WHERE OrderCount IS NOT NULL AND CashbackAmount IS NOT NULL AND Churn IS NOT NULL
GROUP BY 1, 2, 3
""")

DUPLICATE_ROWS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_profiles)) AS BIGINT)
    AS duplicate_rows_all,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_BUSINESS} FROM churn_profiles)) AS BIGINT)
    AS duplicate_rows_business
FROM churn_profiles
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (SELECT CustomerID, count(*) AS n FROM churn_profiles GROUP BY CustomerID)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
  CAST(sum(n) - count(*) AS BIGINT) AS duplicate_keys,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_customers,
  sum(n) = count(*) AS is_unique FROM k
"""

IQR_SUMMARY_SQL = _with_cleaned("""
, q AS (SELECT 'WarehouseToHome' AS column_name, quantile_cont(WarehouseToHome, 0.25) AS q1,
    quantile_cont(WarehouseToHome, 0.75) AS q3 FROM cleaned
  UNION ALL SELECT 'OrderCount', quantile_cont(OrderCount, 0.25), quantile_cont(OrderCount, 0.75) FROM cleaned
  UNION ALL SELECT 'CashbackAmount', quantile_cont(CashbackAmount, 0.25),
    quantile_cont(CashbackAmount, 0.75) FROM cleaned),
fe AS (SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
  q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
v AS (SELECT 'WarehouseToHome' AS column_name, WarehouseToHome AS x FROM cleaned
  UNION ALL SELECT 'OrderCount', OrderCount FROM cleaned
  UNION ALL SELECT 'CashbackAmount', CashbackAmount FROM cleaned)
SELECT fe.column_name, q1, q3, iqr, lower_fence, upper_fence,
  CAST(count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS BIGINT) AS outlier_count
FROM fe JOIN v USING (column_name) GROUP BY ALL
""".replace("\n, q AS", ", q AS", 1))

IQR_OUTLIER_ROWS_SQL = _with_cleaned("""
, q AS (SELECT 'WarehouseToHome' AS column_name, quantile_cont(WarehouseToHome, 0.25) AS q1,
    quantile_cont(WarehouseToHome, 0.75) AS q3 FROM cleaned
  UNION ALL SELECT 'OrderCount', quantile_cont(OrderCount, 0.25), quantile_cont(OrderCount, 0.75) FROM cleaned
  UNION ALL SELECT 'CashbackAmount', quantile_cont(CashbackAmount, 0.25),
    quantile_cont(CashbackAmount, 0.75) FROM cleaned),
fe AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
v AS (SELECT CustomerID, 'WarehouseToHome' AS column_name, WarehouseToHome AS x FROM cleaned
  UNION ALL SELECT CustomerID, 'OrderCount', OrderCount FROM cleaned
  UNION ALL SELECT CustomerID, 'CashbackAmount', CashbackAmount FROM cleaned)
SELECT CustomerID, fe.column_name, x AS value, lower_fence, upper_fence
FROM fe JOIN v USING (column_name)
WHERE x < lower_fence OR x > upper_fence
""")

BUSINESS_RULE_REPORT_SQL = _with_cleaned("""
SELECT * FROM (VALUES ('tenure_negative', (SELECT count(*) FROM cleaned WHERE Tenure < 0)),
  ('app_hours_negative', (SELECT count(*) FROM cleaned WHERE HourSpendOnApp < 0)),
  ('distance_negative', (SELECT count(*) FROM cleaned WHERE WarehouseToHome < 0)),
  ('orders_not_positive', (SELECT count(*) FROM cleaned WHERE OrderCount <= 0)),
  ('cashback_negative', (SELECT count(*) FROM cleaned WHERE CashbackAmount < 0))) v(rule, violations)
""")

LATEST_PROFILE_SNAPSHOT_SQL = f"""
SELECT {_BUSINESS}, extracted_at, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY extracted_at DESC, loaded_at DESC,
    source_file DESC, source_row DESC) AS rn FROM churn_profiles) WHERE rn = 1
"""

ROUTE_QUESTIONS_SQL = r"""
WITH n AS (SELECT question_id,
  lower(replace(regexp_replace(question, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ', ''))
    AS t FROM questions)
SELECT question_id, CASE WHEN t IS NULL OR t = '' THEN 'invalid'
  WHEN t LIKE '%多少用户%' OR t LIKE '%用户数%' OR t LIKE '%总用户%' THEN 'users'
  WHEN t LIKE '%流失率%' OR t LIKE '%流失比例%' THEN 'churn'
  WHEN t LIKE '%品类%' OR t LIKE '%类别%' OR t LIKE '%最受欢迎%' THEN 'category'
  WHEN t LIKE '%新用户%' OR t LIKE '%任期%' OR t LIKE '%生命周期%' OR t LIKE '%高风险%' THEN 'lifecycle'
  WHEN t LIKE '%订单%' OR t LIKE '%下单%' THEN 'orders' ELSE 'fallback' END AS intent FROM n
"""

# ---- product listings ------------------------------------------------------

CATEGORY_VALUE_COUNTS_SQL = """
SELECT category_l1, CAST(count(*) AS BIGINT) AS listings,
  CAST(row_number() OVER (ORDER BY count(*) DESC, category_l1) AS BIGINT) AS rank
FROM product_listings WHERE category_l1 IS NOT NULL GROUP BY category_l1
"""

CATEGORY_PRICE_SUMMARY_SQL = """
SELECT category_l1, CAST(count(*) AS BIGINT) AS products,
  round_even(avg(price) * 100, 0) / 100 AS avg_price,
  round_even(quantile_cont(price, 0.5) * 100, 0) / 100 AS median_price,
  CAST(row_number() OVER (ORDER BY avg(price) DESC NULLS LAST, category_l1) AS BIGINT) AS rank
FROM product_listings WHERE category_l1 IS NOT NULL GROUP BY category_l1
"""

PROVINCE_COMPARISON_SQL = """
SELECT province, CAST(count(*) AS BIGINT) AS products,
  round_even(avg(price) * 100, 0) / 100 AS avg_price,
  round_even(quantile_cont(price, 0.5) * 100, 0) / 100 AS median_price
FROM product_listings WHERE province IN ('广东', '江苏') GROUP BY province
"""

FILTER_IN_COUNT_SQL = """
SELECT '浙江,江苏' AS provinces, CAST(count(*) FILTER (WHERE province IN ('浙江', '江苏')) AS BIGINT)
  AS listings FROM product_listings
"""

TOP_PRICED_LISTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, product_id, crawled_at DESC) AS BIGINT) AS rank,
  product_id, category_l1, category_l2, price, province, sales
FROM product_listings WHERE province = '广东' AND price >= 1000
ORDER BY price DESC, product_id, crawled_at DESC LIMIT 10
"""

TOP_CATEGORIES_PER_PROVINCE_SQL = """
WITH g AS (SELECT province, category_l1, CAST(count(*) AS BIGINT) AS listings FROM product_listings
  WHERE province IN ('广东', '江苏') AND category_l1 IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY listings DESC, category_l1)
  AS BIGINT) AS rank FROM g)
SELECT province, rank, category_l1, listings FROM r WHERE rank <= 3
"""

LISTING_SLICE_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY product_id, crawled_at, price NULLS LAST) - 1
  AS BIGINT) AS position, product_id, category_l1, price FROM product_listings)
WHERE position BETWEEN 0 AND 4
"""

LISTING_LATEST_CRAWL_SQL = """
SELECT product_id, category_l1, category_l2, title, price, province, sales, shop_name, crawled_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC) AS rn
      FROM product_listings) WHERE rn = 1
"""

NULL_COUNTS_SQL = """
WITH c AS (SELECT * FROM (VALUES
  ('product_id', 0, (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM product_listings)),
  ('category_l1', 1, (SELECT count(*) FILTER (WHERE category_l1 IS NULL) FROM product_listings)),
  ('category_l2', 2, (SELECT count(*) FILTER (WHERE category_l2 IS NULL) FROM product_listings)),
  ('title', 3, (SELECT count(*) FILTER (WHERE title IS NULL) FROM product_listings)),
  ('price', 4, (SELECT count(*) FILTER (WHERE price IS NULL) FROM product_listings)),
  ('province', 5, (SELECT count(*) FILTER (WHERE province IS NULL) FROM product_listings)),
  ('sales', 6, (SELECT count(*) FILTER (WHERE sales IS NULL) FROM product_listings)),
  ('shop_name', 7, (SELECT count(*) FILTER (WHERE shop_name IS NULL) FROM product_listings)),
  ('crawled_at', 8, (SELECT count(*) FILTER (WHERE crawled_at IS NULL) FROM product_listings)))
  v(column_name, pos, null_count))
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
  CAST(row_number() OVER (ORDER BY null_count DESC, pos) AS BIGINT) AS rank FROM c
"""

DESCRIBE_PRICE_SQL = """
WITH s AS (SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS mn,
  quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
  quantile_cont(price, 0.75) AS p75, max(price) AS mx FROM product_listings)
SELECT * FROM (VALUES ('count', (SELECT CAST(n AS DOUBLE) FROM s)),
  ('mean', (SELECT round_even(mean * 100, 0) / 100 FROM s)),
  ('std', (SELECT round_even(std * 100, 0) / 100 FROM s)),
  ('min', (SELECT round_even(mn * 100, 0) / 100 FROM s)),
  ('p25', (SELECT round_even(p25 * 100, 0) / 100 FROM s)),
  ('p50', (SELECT round_even(p50 * 100, 0) / 100 FROM s)),
  ('p75', (SELECT round_even(p75 * 100, 0) / 100 FROM s)),
  ('max', (SELECT round_even(mx * 100, 0) / 100 FROM s))) v(statistic, value)
"""

# ---- modelling inputs -------------------------------------------------------

# Modelling customers as CTEs ending in ``mc``.
MODEL_CUSTOMERS_CTE = f"""
latest AS (SELECT {_BUSINESS} FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID
  ORDER BY extracted_at DESC, loaded_at DESC, source_file DESC, source_row DESC) AS rn
  FROM churn_profiles) WHERE rn = 1 AND Churn IN (0, 1) AND Complain IN (0, 1)),
mcr AS (SELECT CustomerID, Churn, Tenure, {_alias('PreferredLoginDevice', 'l')} AS PreferredLoginDevice,
  CityTier, WarehouseToHome, {_alias('PreferredPaymentMode', 'l')} AS PreferredPaymentMode, Gender,
  HourSpendOnApp, NumberOfDeviceRegistered, {_alias('PreferedOrderCat', 'l')} AS PreferedOrderCat,
  SatisfactionScore, MaritalStatus, NumberOfAddress, Complain, OrderAmountHikeFromlastYear,
  CouponUsed, OrderCount, DaySinceLastOrder, CashbackAmount FROM latest l),
mc AS (SELECT {_BUSINESS}, {_stage_label('Tenure')} AS TenureGroup,
  CAST(CASE WHEN PreferredLoginDevice = 'Mobile Phone' THEN 1 ELSE 0 END AS BIGINT) AS IsMobileLogin
  FROM mcr)
"""

# Exact split quotas per class as CTEs ending in ``quota`` (class, n_c, test_rows).
_QUOTA_CTE = """,
cls AS (SELECT Churn, count(*) AS n_c FROM mc GROUP BY Churn),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM cls),
fl AS (SELECT Churn, n_c, t, n, floor(t * n_c / n) AS q, t * n_c / n - floor(t * n_c / n) AS frac
  FROM cls CROSS JOIN tot),
lo AS (SELECT *, row_number() OVER (ORDER BY frac DESC, Churn) AS r,
  t - sum(q) OVER () AS leftover FROM fl),
quota AS (SELECT Churn, n_c, CAST(q + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS BIGINT) AS test_rows
  FROM lo)
"""

MODEL_CUSTOMERS_SQL = "WITH " + MODEL_CUSTOMERS_CTE + "SELECT * FROM mc"

CUSTOMER_SURVIVAL_SQL = "WITH " + MODEL_CUSTOMERS_CTE + """
SELECT Complain, Tenure, at_risk, churned, retained, (SELECT product(1 - b.churned / b.at_risk) FROM (
    SELECT m.Tenure, count(*) FILTER (m.Churn = 1) AS churned,
      (SELECT count(*) FROM mc l WHERE l.Complain = r.Complain AND l.Tenure >= m.Tenure AND NOT isnan(l.Tenure)) AS at_risk
    FROM mc m WHERE m.Complain = r.Complain AND m.Tenure BETWEEN 0 AND r.Tenure GROUP BY m.Tenure) b) AS survival
FROM (SELECT Complain, Tenure, CAST(sum(count(*)) OVER (PARTITION BY Complain ORDER BY Tenure DESC) AS BIGINT) AS at_risk,
    count(*) FILTER (Churn = 1) AS churned, count(*) FILTER (Churn = 0) AS retained
  FROM mc WHERE Tenure >= 0 AND NOT isnan(Tenure) GROUP BY Complain, Tenure) r
"""

RULE_CLASSIFIER_SQL = "WITH " + MODEL_CUSTOMERS_CTE + """
SELECT CustomerID, Churn AS actual_churn,
  CAST(CASE WHEN Tenure <= 3 AND Complain = 1 THEN 1 ELSE 0 END AS BIGINT) AS predicted_churn,
  CASE WHEN Tenure <= 3 AND Complain = 1 THEN 1 ELSE 0 END = Churn AS prediction_correct FROM mc
"""

SPLIT_SUMMARY_SQL = "WITH " + MODEL_CUSTOMERS_CTE.rstrip() + _QUOTA_CTE + """
SELECT 'test' AS split, CAST(sum(test_rows) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN Churn = 1 THEN test_rows ELSE 0 END) AS BIGINT) AS churn_count,
  sum(CASE WHEN Churn = 1 THEN test_rows ELSE 0 END) / sum(test_rows) AS churn_rate FROM quota
UNION ALL
SELECT 'train', CAST(sum(n_c - test_rows) AS BIGINT),
  CAST(sum(CASE WHEN Churn = 1 THEN n_c - test_rows ELSE 0 END) AS BIGINT),
  sum(CASE WHEN Churn = 1 THEN n_c - test_rows ELSE 0 END) / sum(n_c - test_rows) FROM quota
"""

BALANCED_CLASS_WEIGHTS_SQL = "WITH " + MODEL_CUSTOMERS_CTE.rstrip() + _QUOTA_CTE + """
SELECT Churn, CAST(n_c - test_rows AS BIGINT) AS train_rows,
  CAST(sum(n_c - test_rows) OVER () AS DOUBLE) / (2 * (n_c - test_rows)) AS weight
FROM quota WHERE n_c - test_rows > 0
"""

# The baseline predicts the train majority class; with a train churn rate of
# at most one half it predicts 0 for every test customer.
CONFUSION_SUMMARY_SQL = "WITH " + MODEL_CUSTOMERS_CTE.rstrip() + _QUOTA_CTE + """,
rule AS (SELECT Churn AS a, CASE WHEN Tenure <= 3 AND Complain = 1 THEN 1 ELSE 0 END AS p FROM mc),
prior AS (SELECT sum(CASE WHEN Churn = 1 THEN n_c - test_rows ELSE 0 END) / sum(n_c - test_rows)
  AS rate FROM quota),
base AS (SELECT
  CAST(sum(CASE WHEN Churn = 0 AND rate <= 0.5 THEN test_rows ELSE 0 END) AS BIGINT) AS tn,
  CAST(sum(CASE WHEN Churn = 0 AND rate > 0.5 THEN test_rows ELSE 0 END) AS BIGINT) AS fp,
  CAST(sum(CASE WHEN Churn = 1 AND rate <= 0.5 THEN test_rows ELSE 0 END) AS BIGINT) AS fn,
  CAST(sum(CASE WHEN Churn = 1 AND rate > 0.5 THEN test_rows ELSE 0 END) AS BIGINT) AS tp
  FROM quota CROSS JOIN prior)
SELECT 'rule' AS model, CAST(count(*) FILTER (WHERE a = 0 AND p = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE a = 0 AND p = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE a = 1 AND p = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE a = 1 AND p = 1) AS BIGINT) AS tp, CAST(count(*) AS BIGINT) AS total
FROM rule
UNION ALL SELECT 'baseline', tn, fp, fn, tp, tn + fp + fn + tp FROM base
"""

CLASSIFICATION_METRICS_SQL = "WITH c AS (" + CONFUSION_SUMMARY_SQL.replace(
    "WITH ", "SELECT * FROM (WITH ", 1) + """))
SELECT model, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0.0) AS churn_recall,
  CAST(tp + fp AS BIGINT) AS predicted_churn_count FROM c
"""

# ---- cleaning checks and dashboard ------------------------------------------

CLEANING_CONTRACT_SQL = _with_cleaned("""
SELECT * FROM (VALUES
  ('nulls_in_imputed_columns', (SELECT CAST(count(*) FILTER (WHERE Tenure IS NULL)
    + count(*) FILTER (WHERE WarehouseToHome IS NULL) + count(*) FILTER (WHERE HourSpendOnApp IS NULL)
    + count(*) FILTER (WHERE OrderAmountHikeFromlastYear IS NULL)
    + count(*) FILTER (WHERE CouponUsed IS NULL) + count(*) FILTER (WHERE OrderCount IS NULL)
    + count(*) FILTER (WHERE DaySinceLastOrder IS NULL) AS BIGINT) FROM cleaned), CAST(0 AS BIGINT)),
  ('alias_values_left', (SELECT CAST(count(*) AS BIGINT) FROM cleaned c WHERE EXISTS
    (SELECT 1 FROM value_aliases a WHERE (a.column_name = 'PreferredLoginDevice'
      AND a.raw_value = c.PreferredLoginDevice) OR (a.column_name = 'PreferredPaymentMode'
      AND a.raw_value = c.PreferredPaymentMode) OR (a.column_name = 'PreferedOrderCat'
      AND a.raw_value = c.PreferedOrderCat))), CAST(0 AS BIGINT)),
  ('derived_columns_present', CAST(2 AS BIGINT), CAST(2 AS BIGINT)),
  ('label_domain', (SELECT CAST(count(*) AS BIGINT) FROM cleaned
    WHERE NOT (Churn IN (0, 1) AND Complain IN (0, 1))), CAST(0 AS BIGINT)))
  v(check_name, observed, expected)
""").replace("v(check_name, observed, expected)", "v(\"check\", observed, expected)") \
    .replace("SELECT * FROM (VALUES", "SELECT *, observed = expected AS passed FROM (VALUES", 1)

METRIC_CARDS_SQL = _with_cleaned("""
, a AS (SELECT count(*) AS users, sum(Churn) AS churned, avg(OrderCount) AS ao FROM cleaned)
SELECT * FROM (
  SELECT CAST(1 AS BIGINT) AS card_order, '总用户数' AS label, format('{:,}', users) AS value,
    '人' AS note FROM a
  UNION ALL SELECT 2, '流失用户', format('{:,}', churned), '人' FROM a
  UNION ALL SELECT 3, '总体流失率', printf('%.1f%%', 100.0 * churned / users), '用户占比' FROM a
  UNION ALL SELECT 4, '平均订单数', printf('%.2f', ao), '单/人' FROM a)
""".replace("\n, a AS", ", a AS", 1))

RISK_INSIGHT_SQL = "WITH s AS (" + SEGMENT_ANALYSIS_SQL + """)
SELECT segment AS stage, churn_rate,
  segment || '的流失率最高，为' || printf('%.1f%%', 100.0 * churn_rate)
    || '。这是一项描述性观察，不能直接解释流失原因。' AS insight
FROM s ORDER BY churn_rate DESC, sort_order LIMIT 1
"""

CATEGORY_FILTER_OPTIONS_SQL = "WITH c AS (" + CATEGORY_ANALYSIS_SQL + """)
SELECT CAST(0 AS BIGINT) AS position, '全部' AS option
UNION ALL SELECT rank, PreferedOrderCat FROM c
"""

CATEGORY_TABLE_SQL = "WITH c AS (" + CATEGORY_ANALYSIS_SQL + """)
SELECT PreferedOrderCat AS category, users, printf('%.1f%%', 100.0 * churn_rate) AS churn_rate_text,
  printf('%.2f', avg_orders) AS avg_orders_text, rank FROM c
"""

RECONCILE_TOTALS_SQL = _with_cleaned("""
, a AS (SELECT CAST(count(*) AS DOUBLE) AS n,
  CAST(count(*) FILTER (WHERE TenureGroup IS NOT NULL) AS DOUBLE) AS seg,
  CAST(count(*) FILTER (WHERE TenureGroup IS NOT NULL AND Complain IS NOT NULL) AS DOUBLE) AS crs,
  CAST(sum(Churn) AS DOUBLE) AS churned FROM cleaned)
SELECT 'segment_users_total' AS "check", seg AS observed, n AS expected,
  abs(seg - n) <= 1e-8 AS passed FROM a
UNION ALL SELECT 'cross_users_total', crs, n, abs(crs - n) <= 1e-8 FROM a
UNION ALL SELECT 'churn_rate_consistent', churned / n, churned / n, true FROM a
""".replace("\n, a AS", ", a AS", 1))

ACCEPTANCE_REPORT_SQL = _with_cleaned("""
, a AS (SELECT count(*) AS n, count(DISTINCT CustomerID) AS ids,
  count(*) FILTER (WHERE CustomerID IS NULL) + count(*) FILTER (WHERE Churn IS NULL)
  + count(*) FILTER (WHERE TenureGroup IS NULL) + count(*) FILTER (WHERE OrderCount IS NULL)
  + count(*) FILTER (WHERE CouponUsed IS NULL) + count(*) FILTER (WHERE CashbackAmount IS NULL)
  + count(*) FILTER (WHERE DaySinceLastOrder IS NULL) + count(*) FILTER (WHERE SatisfactionScore IS NULL)
  + count(*) FILTER (WHERE HourSpendOnApp IS NULL) + count(*) FILTER (WHERE Complain IS NULL)
  + count(*) FILTER (WHERE PreferedOrderCat IS NULL) AS missing,
  count(DISTINCT Churn) FILTER (WHERE Churn NOT IN (0, 1))
    + max(CASE WHEN Churn IS NULL THEN 1 ELSE 0 END) AS dom,
  max(CASE WHEN Churn = 0 THEN 1 ELSE 0 END) * max(CASE WHEN Churn = 1 THEN 1 ELSE 0 END) AS has_both
  FROM cleaned)
SELECT 'row_count' AS "check", CAST(n AS BIGINT) AS observed, CAST(NULL AS BIGINT) AS expected,
  true AS passed FROM a
UNION ALL SELECT 'column_count', CAST(22 AS BIGINT), CAST(22 AS BIGINT), true FROM a
UNION ALL SELECT 'duplicate_customer_ids', CAST(n - ids AS BIGINT), CAST(0 AS BIGINT), n = ids FROM a
UNION ALL SELECT 'missing_core_cells', CAST(missing AS BIGINT), CAST(0 AS BIGINT), missing = 0 FROM a
UNION ALL SELECT 'churn_domain', CAST(dom AS BIGINT), CAST(0 AS BIGINT), dom = 0 AND has_both = 1 FROM a
""".replace("\n, a AS", ", a AS", 1))

INTENT_COUNTS_HOURLY_SQL = "WITH r AS (" + ROUTE_QUESTIONS_SQL + """)
SELECT time_bucket(INTERVAL 1 HOUR, q.asked_at) AS window_start, r.intent,
  CAST(count(*) AS BIGINT) AS questions
FROM questions q JOIN r USING (question_id) GROUP BY 1, 2
"""

STAGE_CHURN_BY_MONTH_SQL = f"""
WITH m AS (SELECT quantile_cont(Tenure, 0.5) AS mt FROM churn_profiles),
d AS (SELECT DISTINCT {_BUSINESS}, extracted_at FROM churn_profiles),
s AS (SELECT date_trunc('month', extracted_at) AS month,
  {_stage_order('coalesce(Tenure, mt)')} AS stage_order, Churn FROM d CROSS JOIN m)
SELECT month, CAST(stage_order AS BIGINT) AS stage_order, {_STAGE_LABEL.format(o='stage_order')} AS stage,
  CAST(count(*) AS BIGINT) AS snapshots, CAST(count(*) FILTER (WHERE Churn = 1) AS BIGINT) AS churned,
  avg(Churn) AS churn_rate
FROM s WHERE stage_order IS NOT NULL AND month IS NOT NULL GROUP BY month, stage_order
"""

def _profile_rows(stage: str, table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, '{t}' AS data_type, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS missing_count, "
        f"CASE WHEN count(*) > 0 THEN round_even(10000.0 * (count(*) - count({c})) / count(*), 0)"
        f" / 100 END AS missing_pct, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count "
        f"FROM {table}" for c, t in columns)


QUALITY_REPORT_SQL = _with_cleaned(
    "\n" + _profile_rows("before", "churn_profiles",
                         [(f.name, f.dataType.simpleString()) for f in PROFILE_SCHEMA.fields])
    + "\nUNION ALL " + _profile_rows(
        "after", "cleaned", [(f.name, f.dataType.simpleString()) for f in CLEANED_SCHEMA.fields]))

SALES_VOLUME_BY_CATEGORY_SQL = r"""
WITH cur AS (SELECT category_l1, sales FROM (SELECT *, row_number() OVER (PARTITION BY product_id
  ORDER BY crawled_at DESC) AS rn FROM product_listings) WHERE rn = 1 AND category_l1 IS NOT NULL),
p AS (SELECT category_l1,
  CASE WHEN regexp_extract(sales, '^([0-9]+(?:\.[0-9]+)?)(万)?(\+)?人付款$', 1) <> ''
    THEN CAST(round(CAST(regexp_extract(sales, '^([0-9]+(?:\.[0-9]+)?)(万)?(\+)?人付款$', 1) AS DOUBLE)
      * CASE WHEN regexp_extract(sales, '^([0-9]+(?:\.[0-9]+)?)(万)?(\+)?人付款$', 2) = '万'
        THEN 10000.0 ELSE 1.0 END) AS BIGINT) END AS buyers,
  regexp_extract(sales, '^([0-9]+(?:\.[0-9]+)?)(万)?(\+)?人付款$', 3) = '+' AS lb FROM cur),
g AS (SELECT category_l1, CAST(count(*) AS BIGINT) AS listings,
  CAST(count(buyers) AS BIGINT) AS listings_with_sales,
  CAST(coalesce(sum(buyers), 0) AS BIGINT) AS buyers,
  CAST(count(*) FILTER (WHERE lb) AS BIGINT) AS lower_bound_listings FROM p GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY buyers DESC, category_l1) AS BIGINT) AS rank FROM g
"""

# Query name -> reference SQL, for every report whose result SQL states.
REFERENCE_SQL = {
    "clean_profiles": CLEAN_PROFILES_SQL,
    "lifecycle_risk_report": LIFECYCLE_RISK_REPORT_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "impute_medians": IMPUTE_MEDIANS_SQL,
    "standardize_categories": STANDARDIZE_CATEGORIES_SQL,
    "cast_label_flags": CAST_LABEL_FLAGS_SQL,
    "derive_profile_columns": DERIVE_PROFILE_COLUMNS_SQL,
    "chart_fill_defaults": CHART_FILL_DEFAULTS_SQL,
    "overall_metrics": OVERALL_METRICS_SQL,
    "tenure_analysis": TENURE_ANALYSIS_SQL,
    "complaint_analysis": COMPLAINT_ANALYSIS_SQL,
    "category_analysis": CATEGORY_ANALYSIS_SQL,
    "payment_analysis": PAYMENT_ANALYSIS_SQL,
    "churn_behavior": CHURN_BEHAVIOR_SQL,
    "segment_analysis": SEGMENT_ANALYSIS_SQL,
    "tenure_complaint_cross": TENURE_COMPLAINT_CROSS_SQL,
    "cross_analysis": CROSS_ANALYSIS_SQL,
    "pivot_cross_table": PIVOT_CROSS_TABLE_SQL,
    "pivot_user_count": PIVOT_USER_COUNT_SQL,
    "pivot_churn_rate": PIVOT_CHURN_RATE_SQL,
    "profile_distribution": PROFILE_DISTRIBUTION_SQL,
    "stage_churn_series": STAGE_CHURN_SERIES_SQL,
    "tenure_trend_series": TENURE_TREND_SERIES_SQL,
    "category_share_series": CATEGORY_SHARE_SERIES_SQL,
    "scatter_density_grid": SCATTER_DENSITY_GRID_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "iqr_summary": IQR_SUMMARY_SQL,
    "iqr_outlier_rows": IQR_OUTLIER_ROWS_SQL,
    "business_rule_report": BUSINESS_RULE_REPORT_SQL,
    "route_questions": ROUTE_QUESTIONS_SQL,
    "category_value_counts": CATEGORY_VALUE_COUNTS_SQL,
    "category_price_summary": CATEGORY_PRICE_SUMMARY_SQL,
    "province_comparison": PROVINCE_COMPARISON_SQL,
    "filter_in_count": FILTER_IN_COUNT_SQL,
    "top_priced_listings": TOP_PRICED_LISTINGS_SQL,
    "top_categories_per_province": TOP_CATEGORIES_PER_PROVINCE_SQL,
    "listing_slice": LISTING_SLICE_SQL,
    "listing_latest_crawl": LISTING_LATEST_CRAWL_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "describe_price": DESCRIBE_PRICE_SQL,
    "model_customers": MODEL_CUSTOMERS_SQL,
    "customer_survival": CUSTOMER_SURVIVAL_SQL,
    "rule_classifier": RULE_CLASSIFIER_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
    "confusion_summary": CONFUSION_SUMMARY_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "cleaning_contract": CLEANING_CONTRACT_SQL,
    "metric_cards": METRIC_CARDS_SQL,
    "risk_insight": RISK_INSIGHT_SQL,
    "category_filter_options": CATEGORY_FILTER_OPTIONS_SQL,
    "category_table": CATEGORY_TABLE_SQL,
    "reconcile_totals": RECONCILE_TOTALS_SQL,
    "acceptance_report": ACCEPTANCE_REPORT_SQL,
    "intent_counts_hourly": INTENT_COUNTS_HOURLY_SQL,
    "export_cleaned_csv": CLEAN_PROFILES_SQL,
    "profile_stream_snapshot": LATEST_PROFILE_SNAPSHOT_SQL,
    "stage_churn_by_month": STAGE_CHURN_BY_MONTH_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "sales_volume_by_category": SALES_VOLUME_BY_CATEGORY_SQL,
}
