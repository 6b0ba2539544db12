"""A hand-made shop with known answers, including odd rows.

All rows are made up for the tests. Leaf baskets of the seven orders with
counted lines: 1 {phone, hat}, 2 {phone, earphones}, 3 {phone, hat, snack},
4 {hat, snack}, 5 {phone, hat}, 6 {toy}, 7 {earphones, hat}.
"""

import datetime as dt
import os

from tillroll.sources.tables import SCHEMAS

PAID, PENDING, CANCELLED, REFUNDED, PARTLY = "已支付", "待支付", "已取消", "已退款", "部分退款"

TREE = [
    (10, "electronics", None, 1),
    (11, "clothing", None, 1),
    (12, "food", None, 1),
    (13, "toy", None, 1),
    (101, "phone", 10, 2),
    (102, "earphones", 10, 2),
    (111, "hat", 11, 2),
    (121, "snack", 12, 2),
    (131, "toy", 13, 2),
]


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


PRODUCTS = [
    (pid, f"SKU{pid}", f"item {pid}", cat, "brand", 1.0, _ts("2019-01-01 00:00:00"))
    for pid, cat in [(1, 101), (6, 101), (2, 102), (3, 111), (4, 121), (5, 131), (7, None), (8, 999)]
]


def _order(oid, ts, method, status, landed=None):
    ts_v = _ts(ts)
    ing = _ts(landed) if landed else (ts_v + dt.timedelta(minutes=5) if ts_v else _ts("2020-07-01 00:00:00"))
    return (oid, 500 + oid, ts_v, method, status, "app", 10.0, None, ing)


ORDERS = [
    _order(1, "2020-01-01 10:00:00", "cash", PAID),
    _order(1, "2020-01-01 10:00:00", "cash", PAID),  # exact copy
    _order(2, "2020-01-31 23:59:59", "card", REFUNDED),
    _order(3, "2020-02-29 12:00:00", "cash", PARTLY, landed="2020-03-05 00:00:00"),  # lands late
    _order(4, "2020-03-31 08:00:00", " card", PAID),  # padded method
    _order(5, "2020-04-01 00:00:00", "cash", REFUNDED),
    _order(6, "2020-04-05 09:00:00", "card", PAID),
    _order(7, "2020-06-30 18:00:00", "cash", PAID),
    _order(8, "2020-06-30 19:00:00", "card", PAID),  # no lines
    _order(10, None, "", PAID),  # no time, blank method
]

LINES = [
    (1, 1, 1, 1, 5.0),
    (1, 2, 3, 2, 5.0),
    (2, 1, 1, 1, 5.0),
    (2, 1, 1, 1, 5.0),  # exact copy
    (2, 2, 6, 1, 5.0),
    (2, 3, 2, 1, 5.0),
    (3, 1, 1, 1, 5.0),
    (3, 2, 3, 1, 5.0),
    (3, 3, 4, 3, 5.0),
    (4, 1, 3, 1, 5.0),
    (4, 2, 4, 1, 5.0),
    (4, 3, 2, 0, 5.0),  # zero quantity
    (5, 1, 1, 1, 5.0),
    (5, 2, 3, 1, 5.0),
    (5, 3, None, 1, 5.0),  # no product
    (6, 1, 5, 1, 5.0),
    (6, 2, 99, 1, 5.0),  # unknown product
    (7, 1, 2, 1, 5.0),
    (7, 2, 3, 1, 5.0),
    (7, 3, 7, 1, 5.0),  # product without category
    (99, 1, 1, 1, 5.0),  # order never exported
]

UPDATES = [
    (1001, 1, REFUNDED, _ts("2020-01-05 00:00:00"), _ts("2020-01-05 00:00:01"), 5.0, None),
    (1002, 1, PAID, _ts("2020-01-03 00:00:00"), _ts("2020-01-20 00:00:00"), None, None),  # arrives late, older
    (1002, 1, PAID, _ts("2020-01-03 00:00:00"), _ts("2020-01-20 00:00:00"), None, None),  # redelivered
    (1003, 4, CANCELLED, _ts("2020-04-02 00:00:00"), _ts("2020-04-02 00:00:00"), None, None),
    (1004, 4, PAID, _ts("2020-04-02 00:00:00"), _ts("2020-04-02 00:00:00"), None, None),  # same instant, larger id
    (1005, 77, PAID, _ts("2020-04-02 00:00:00"), _ts("2020-04-02 00:00:00"), None, None),  # unknown order
]


def write_fixture(spark, folder: str) -> str:
    for name, rows in [
        ("category_tree", TREE),
        ("products", PRODUCTS),
        ("shop_orders", ORDERS),
        ("order_lines", LINES),
        ("status_updates", UPDATES),
    ]:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
