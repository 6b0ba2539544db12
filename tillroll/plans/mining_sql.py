"""Reference SQL of the mining jobs (see ``mining_jobs``)."""

from tillroll.plans.sql_common import (
    COUNTED_LINES_CTE,
    LEAF_BASKETS_CTE,
    clean_method_sql,
    frequent_sets_sql,
    frozenset_sql,
    joined_sql,
)

_MULTI_CTE = COUNTED_LINES_CTE + """,
multi_b AS (
    SELECT order_id, list_sort(list_distinct(list(parent) || list(parent || '_' || leaf))) AS items
    FROM counted GROUP BY order_id
)"""

_PAYMENT_CTE = COUNTED_LINES_CTE + f""",
pay_b AS (
    SELECT order_id,
           list_sort(list_distinct(list(leaf) || list('支付方式_' || {clean_method_sql("payment_method")}))) AS items
    FROM counted GROUP BY order_id
)"""

_REFUND_CTE = COUNTED_LINES_CTE + """,
refund_b AS (
    SELECT order_id, list_sort(list_distinct(list(leaf) || list('STATUS_' || payment_status))) AS items
    FROM counted WHERE payment_status IN ('已退款', '部分退款') GROUP BY order_id
)"""

_PARENT_CTE = COUNTED_LINES_CTE + """,
parent_b AS (SELECT order_id, list_sort(list_distinct(list(parent))) AS items FROM counted GROUP BY order_id)"""

FREQUENT_LEAF_SETS_SQL = frequent_sets_sql(LEAF_BASKETS_CTE, "leaf_b", "0.01")

CATEGORY_ITEMSETS_REPORT_SQL = f"""
SELECT {joined_sql("items")} AS itemsets, freq, support
FROM ({frequent_sets_sql(_MULTI_CTE, "multi_b", "0.02")})"""

PAYMENT_CATEGORY_ITEMSETS_REPORT_SQL = f"""
SELECT {frozenset_sql("items")} AS itemsets, freq, support
FROM ({frequent_sets_sql(_PAYMENT_CTE, "pay_b", "0.01")})"""

REFUND_ITEMSETS_REPORT_SQL = f"""
SELECT {frozenset_sql("items")} AS itemsets, freq, support
FROM ({frequent_sets_sql(_REFUND_CTE, "refund_b", "0.005")})"""

PARENT_CATEGORY_ITEMSETS_SQL = f"""
SELECT {joined_sql("items")} AS itemsets, freq, support
FROM ({frequent_sets_sql(_PARENT_CTE, "parent_b", "0.02")})"""

ASSOCIATION_RULES_ALL_SQL = f"""
WITH fs AS ({FREQUENT_LEAF_SETS_SQL}),
splits AS (
    SELECT items, support, m,
           list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents
    FROM fs, range(1, (1 << len(items)) - 1) r(m)
    WHERE len(items) >= 2
),
r AS (
    SELECT s.antecedents, list_filter(s.items, lambda x: NOT list_contains(s.antecedents, x)) AS consequents,
           a.support AS a, s.support AS s
    FROM splits s JOIN fs a ON a.items = s.antecedents
)
SELECT r.antecedents, r.consequents, r.a AS antecedent_support, c.support AS consequent_support, r.s AS support,
       r.s / r.a AS confidence, r.s / r.a / c.support AS lift, 1.0 AS representativity,
       r.s - r.a * c.support AS leverage,
       CASE WHEN r.s / r.a >= 1 THEN 'Infinity'::DOUBLE ELSE (1 - c.support) / (1 - r.s / r.a) END AS conviction,
       CASE WHEN greatest(r.s * (1 - r.a), r.a * (c.support - r.s)) = 0 THEN 0.0
            ELSE (r.s - r.a * c.support) / greatest(r.s * (1 - r.a), r.a * (c.support - r.s)) END AS zhangs_metric,
       r.s / (r.a + c.support - r.s) AS jaccard,
       CASE WHEN c.support >= 1 THEN 0.0 ELSE (r.s / r.a - c.support) / (1 - c.support) END AS certainty,
       (r.s / r.a + r.s / c.support) / 2 AS kulczynski
FROM r JOIN fs c ON c.items = r.consequents"""

REFUND_PREDICTIVE_RULES_SQL = f"""
WITH fs AS ({frequent_sets_sql(_REFUND_CTE, "refund_b", "0.005")}),
t AS (
    SELECT items, support,
           list_filter(items, lambda x: starts_with(x, 'STATUS_')) AS st,
           list_filter(items, lambda x: NOT starts_with(x, 'STATUS_')) AS ante
    FROM fs
)
SELECT {joined_sql("t.ante")} AS antecedents, t.st[1] AS consequent, t.support,
       t.support / a.support AS confidence, t.support / a.support / c.support AS lift,
       t.support - a.support * c.support AS leverage
FROM t JOIN fs a ON a.items = t.ante JOIN fs c ON c.items = t.st
WHERE len(t.st) = 1 AND len(t.ante) >= 1"""

LEAF_PAIR_COOCCURRENCE_SQL = f"""
WITH {LEAF_BASKETS_CTE},
nb AS (SELECT count(*) AS n FROM leaf_b),
s AS (SELECT item, count(*) AS f FROM (SELECT unnest(items) AS item FROM leaf_b) GROUP BY item),
p AS (
    SELECT x.a AS leaf_a, x.b AS leaf_b, count(*) AS freq FROM (
        SELECT unnest(list_transform(range(1, len(items)), lambda i: list_transform(
            list_slice(items, i + 1, len(items)), lambda y: {{'a': items[i], 'b': y}}))) AS row_list
        FROM leaf_b
    ), unnest(row_list) AS t(x)
    GROUP BY 1, 2
)
SELECT p.leaf_a, p.leaf_b, p.freq, p.freq / (SELECT n FROM nb) AS support,
       (p.freq / (SELECT n FROM nb)) / ((sa.f / (SELECT n FROM nb)) * (sb.f / (SELECT n FROM nb))) AS lift
FROM p JOIN s sa ON sa.item = p.leaf_a JOIN s sb ON sb.item = p.leaf_b"""

PAYMENT_CATEGORY_LIFT_SQL = f"""
WITH {COUNTED_LINES_CTE},
b AS (
    SELECT order_id, list_distinct(list(leaf)) AS items, any_value({clean_method_sql("payment_method")}) AS method
    FROM counted GROUP BY order_id
),
nb AS (SELECT count(*) AS n FROM b),
lf AS (SELECT leaf, count(*) AS f FROM (SELECT unnest(items) AS leaf FROM b) GROUP BY leaf),
mf AS (SELECT method, count(*) AS f FROM b WHERE method IS NOT NULL GROUP BY method),
j AS (SELECT method, leaf, count(*) AS freq FROM (SELECT method, unnest(items) AS leaf FROM b WHERE method IS NOT NULL) GROUP BY 1, 2)
SELECT j.method AS payment_method, j.leaf, j.freq, j.freq / (SELECT n FROM nb) AS support,
       (j.freq / (SELECT n FROM nb)) / ((mf.f / (SELECT n FROM nb)) * (lf.f / (SELECT n FROM nb))) AS lift
FROM j JOIN mf ON mf.method = j.method JOIN lf ON lf.leaf = j.leaf"""

TOP_ITEMSETS_PER_SIZE_SQL = f"""
WITH {LEAF_BASKETS_CTE},
nb AS (SELECT count(*) AS n FROM leaf_b),
subsets AS (
    SELECT [x] AS s FROM (SELECT unnest(items) AS x FROM leaf_b)
    UNION ALL
    SELECT [items[i], items[j]] FROM leaf_b, range(1, len(items) + 1) r1(i), range(1, len(items) + 1) r2(j) WHERE i < j
    UNION ALL
    SELECT [items[i], items[j], items[k]] FROM leaf_b, range(1, len(items) + 1) r1(i), range(1, len(items) + 1) r2(j),
           range(1, len(items) + 1) r3(k) WHERE i < j AND j < k
),
c AS (SELECT len(s) AS size, {joined_sql("s")} AS itemsets, count(*) AS freq FROM subsets GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY size ORDER BY freq DESC, itemsets) AS rank FROM c)
SELECT CAST(size AS INTEGER) AS size, CAST(rank AS INTEGER) AS rank, itemsets, freq, freq / (SELECT n FROM nb) AS support
FROM r WHERE rank <= 10"""

_YEARLY_CTE = LEAF_BASKETS_CTE + """,
yb AS (
    SELECT b.items, year(o.order_ts) AS year FROM leaf_b b
    JOIN (SELECT DISTINCT order_id, order_ts FROM shop_orders) o ON o.order_id = b.order_id
    WHERE o.order_ts IS NOT NULL
)"""

YEARLY_PAIR_RULE_DRIFT_SQL = f"""
WITH {_YEARLY_CTE},
ny AS (SELECT year, count(*) AS n FROM yb GROUP BY year),
s AS (SELECT year, item, count(*) AS f FROM (SELECT year, unnest(items) AS item FROM yb) GROUP BY 1, 2),
p AS (
    SELECT year, items[i] AS a, items[j] AS c, count(*) AS freq
    FROM yb, range(1, len(items) + 1) r1(i), range(1, len(items) + 1) r2(j) WHERE i <> j GROUP BY 1, 2, 3
)
SELECT CAST(p.year AS INTEGER) AS year, p.a AS antecedent, p.c AS consequent, p.freq / ny.n AS support,
       p.freq / sa.f AS confidence, (p.freq / sa.f) / (sc.f / ny.n) AS lift
FROM p JOIN ny ON ny.year = p.year JOIN s sa ON sa.year = p.year AND sa.item = p.a
JOIN s sc ON sc.year = p.year AND sc.item = p.c
WHERE p.freq * 100 >= ny.n"""

_QUARTER_CTE = LEAF_BASKETS_CTE + """,
qb AS (
    SELECT b.items, strftime(o.order_ts, '%Y') || 'Q' || quarter(o.order_ts) AS yq FROM leaf_b b
    JOIN (SELECT DISTINCT order_id, order_ts FROM shop_orders) o ON o.order_id = b.order_id
    WHERE o.order_ts IS NOT NULL
)"""

QUARTERLY_ITEMSETS_SQL = f"""
WITH RECURSIVE {_QUARTER_CTE},
nq AS (SELECT yq, count(*) AS n FROM qb GROUP BY yq),
singles AS (
    SELECT e.yq, e.item, count(*) AS freq FROM (SELECT yq, unnest(items) AS item FROM qb) e
    JOIN nq ON nq.yq = e.yq GROUP BY e.yq, e.item, nq.n HAVING count(*) * 50 >= nq.n
),
sets(yq, items, last_item, freq) AS (
    SELECT yq, [item], item, freq FROM singles
    UNION ALL
    SELECT s.yq, s.items || [x.item], x.item,
           (SELECT count(*) FROM qb WHERE qb.yq = s.yq AND list_has_all(qb.items, s.items || [x.item]))
    FROM sets s JOIN singles x ON x.yq = s.yq AND x.item > s.last_item
    WHERE (SELECT count(*) FROM qb WHERE qb.yq = s.yq AND list_has_all(qb.items, s.items || [x.item])) * 50
          >= (SELECT n FROM nq WHERE nq.yq = s.yq)
)
SELECT s.yq AS year_quarter, {joined_sql("s.items")} AS itemsets, s.freq, s.freq / nq.n AS support
FROM sets s JOIN nq ON nq.yq = s.yq"""

BASKET_RECOMMENDATIONS_SQL = f"""
WITH {LEAF_BASKETS_CTE},
rules AS (
    SELECT antecedents, consequents[1] AS recommended, confidence, lift
    FROM ({ASSOCIATION_RULES_ALL_SQL}) WHERE len(consequents) = 1
),
cand AS (
    SELECT b.order_id, r.recommended, r.antecedents, r.confidence, r.lift,
           row_number() OVER (PARTITION BY b.order_id
                              ORDER BY r.confidence DESC, r.lift DESC, r.recommended, r.antecedents) AS rn
    FROM leaf_b b JOIN rules r ON list_has_all(b.items, r.antecedents) AND NOT list_contains(b.items, r.recommended)
)
SELECT order_id, recommended, antecedents, confidence, lift FROM cand WHERE rn = 1"""

SQL = {
    "frequent_itemsets": FREQUENT_LEAF_SETS_SQL,
    "category_itemsets_report": CATEGORY_ITEMSETS_REPORT_SQL,
    "payment_category_itemsets_report": PAYMENT_CATEGORY_ITEMSETS_REPORT_SQL,
    "refund_itemsets_report": REFUND_ITEMSETS_REPORT_SQL,
    "parent_category_itemsets": PARENT_CATEGORY_ITEMSETS_SQL,
    "association_rules_all": ASSOCIATION_RULES_ALL_SQL,
    "refund_predictive_rules": REFUND_PREDICTIVE_RULES_SQL,
    "leaf_pair_cooccurrence": LEAF_PAIR_COOCCURRENCE_SQL,
    "payment_category_lift": PAYMENT_CATEGORY_LIFT_SQL,
    "top_itemsets_per_size": TOP_ITEMSETS_PER_SIZE_SQL,
    "yearly_pair_rule_drift": YEARLY_PAIR_RULE_DRIFT_SQL,
    "quarterly_itemsets": QUARTERLY_ITEMSETS_SQL,
    "basket_recommendations": BASKET_RECOMMENDATIONS_SQL,
}
